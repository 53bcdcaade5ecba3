import hashlib
import random
import re
import zlib
from collections import Counter

from seisflow.llm.html_text import extracted, main_text
from seisflow.llm.language import document_languages, recognised
from seisflow.llm.personal_data import personal_data
from seisflow.llm.quality import rule_report
from seisflow.llm.secrets import FINDING, redacted, secret_findings
from seisflow.llm.sharding import sharded


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, covered = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7)), set()
    for i in range(len(words) - 7):
        if seen[tuple(words[i:i + 8])] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_a_plain_count(spark, odd_documents, no_documents):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))).replace("a b", "a\nb", 3) + "#|" * rng.randint(0, 2) for _ in range(60)]
    rows = [*enumerate(texts), *((100 + i, r["text"]) for i, r in enumerate(odd_documents.collect()))]
    got = {r["doc_id"]: r for r in rule_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        n_words, *_, repeated = want = _measures(text)
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (n_words < 20 or 100 * repeated > 30 * n_words) and not (r["kept"] and r["base_failed"])
    assert rule_report(no_documents).count() == 0


def test_personal_data_spans(spark, odd_documents, no_documents):
    # Made-up addresses and numbers; the card number is a published test number.
    text = "Mail a.b@c.example.org%x@d.example 10.0.0.256 10.0.0.255 or 4111 1111 1111 1111, +44 (20) 7946-0999 +1 234 é"
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = [("email", "a.b@c.example.org"), ("email", "%x@d.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0999")]
    want = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in spans)
    assert row["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
    assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [2, 1, 1, 1]
    assert set(want.split(",")) <= set(row["spans"].split(","))
    long = spark.createDataFrame([(1, "1.1.1.1 " * 1201 + "7" * 50000)], "doc_id long, text string")
    assert personal_data(long).first()["spans"].split(",")[-1] == "ip:9600:9607"
    assert {r["spans"] for r in personal_data(odd_documents).collect()} == {""} and personal_data(no_documents).count() == 0


def _corpus(spark):
    rng = random.Random(3)
    words = {"en": "the and of that with this from have", "de": "der und nicht eine für über schön zwischen", "fr": "les des être où très avec même été"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages_are_recognised(spark, odd_documents, no_documents):
    corpus = _corpus(spark)
    got = document_languages(corpus).join(corpus, "doc_id").where("held_out").collect()
    assert len(got) > 10 and all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in got)
    odd = document_languages(odd_documents).collect()
    assert {r["lang_pred"] for r in odd if r["doc_id"] in (1, 2, 3)} == {"und"} and len(odd) == 12
    assert document_languages(no_documents).count() == 0
    assert recognised(corpus).count() == 120 and recognised(odd_documents).columns == odd_documents.columns


def test_secrets_are_found_and_masked(spark, odd_documents, no_documents):
    # Keys made up for the test.
    rng = random.Random(4)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(i, f'some words token = "{k}" and card {10**15 + i} here', "src", 9) for i, k in enumerate(keys)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = secret_findings(documents)
    secrets = {(r["doc_id"], rows[r["doc_id"]][1][r["start"]:r["end"]]) for r in found.where("secret").collect()}
    assert secrets == set(enumerate(keys))
    masked = redacted(documents, found).orderBy("doc_id").first()
    assert masked["text"] == 'some words token = "[secret]" and card 1000000000000000 here' and masked["n_chars"] == len(masked["text"])
    same = redacted(odd_documents, secret_findings(odd_documents))
    assert same.exceptAll(odd_documents).count() == 0 == secret_findings(no_documents).count()


def test_values_are_found_behind_unquoted_names():
    # Keys and passwords made up for the test.
    key = "ghp_x7Kq2LmN8pRs4TuV6wYz"
    for name in ("GITHUB_TOKEN", "client_secret", "DB_PASSWORD", "AWS_SECRET_ACCESS_KEY", "OAUTH2_CLIENT_SECRET", "SECRET_KEY", "DEPLOY_ID", "--token"):
        found = [m["value"] or m[0] for m in FINDING.finditer(f"export {name}={key} next")]
        assert found == [key], name
    assert [m["value"] for m in FINDING.finditer("S3_BUCKET_DB_PASSWORD=correct-horse\n")] == ["correct-horse"]
    assert [m[0] for m in FINDING.finditer("see QWxhZGRpbjpvcGVuIHNlc2FtZQ== and 4f3a9b7c2d1e8f60: old")] == ["QWxhZGRpbjpvcGVuIHNlc2FtZQ==", "4f3a9b7c2d1e8f60"]


def test_unquoted_assignments_are_masked(spark):
    # Keys made up for the test.
    rng = random.Random(6)
    names = ("GITHUB_TOKEN", "client_secret", "DB_PASSWORD", "AWS_SECRET_ACCESS_KEY")
    rows = [(i, f"export {names[i % 4]}={''.join(rng.choices('0123456789abcdefXYZ', k=32))} and card {10**15 + i} here") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in redacted(documents, secret_findings(documents)).collect()}
    assert masked == {i: f"export {names[i % 4]}=[secret] and card {10**15 + i} here" for i in range(40)}


def test_articles_without_the_site_around_them(spark):
    def page(i, body):
        return (i, f"https://a.example/{i}", f'<html><head><title>t</title><script>"</p>"</script></head><body><div>Our site</div><nav>menu</nav>{body}<footer>f</footer>')
    rows = [page(i, f"<div class='text'><p>Story {i} &amp; <b>more</b>\n text<p>End {i}</div><div class=comments>hi {i}</div>") for i in range(6)]
    rows += [page(6, "<article><h1>A</h1>x<br>y<p>Our site</p></article>"), (7, None, None), (8, "no url", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extracted(pages).collect()}
    assert got == {i: (t, len(t)) for i, t in [*((i, f"Story {i} & more text\nEnd {i}") for i in range(6)), (6, "A\nx y\nOur site"), (7, ""), (8, "plain")]}
    assert extracted(pages.where("false")).count() == 0


def test_class_names_never_exclude_the_page_or_its_article():
    story = "<h1>Title</h1><p>The story of the day.</p>"
    for page in (f'<body class="right-sidebar">{story}</body>', f'<div class="no-sidebar">{story}</div>', f'<article class="post tag-search">{story}</article>',
                 f'<body class="search"><article class="related">{story}</article></body>', f'<div class="widget"><main id="search">{story}</main></div>',
                 f'<div class="banner"><article>{story}</article></div>'):
        assert main_text(page, set()) == "Title\nThe story of the day.", page
    beside = '<div class="comments-area"><article class="comment">Nice</article></div><div class="site-header">Logo</div><div class="sidebar">More</div>'
    assert main_text(f"<article>{story}</article>{beside}", set()) == "Title\nThe story of the day."


def test_main_text_beside_marked_teasers():
    teasers = "".join(f"<article><h3>Teaser {i}</h3></article>" for i in range(3))
    story = "<p>The first part of a long story.</p><p>And its second part.</p>"
    assert main_text(f"<div>{story}</div><div>{teasers}</div>", set()) == "The first part of a long story.\nAnd its second part."
    assert main_text(f"<div>{teasers}</div>", set()) == "Teaser 0\nTeaser 1\nTeaser 2"
    assert main_text(f"<article>Lead</article><div>{story}</div>", set()) == "Lead\nThe first part of a long story.\nAnd its second part."


def _texts(spark, pages):
    rows = [(i, f"https://{host}.example/{i}", page) for i, (host, page) in enumerate(pages)]
    return [r["text"] for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_templates_of_hosts(spark):
    def marked(i):
        return (f'<article id="post-{i}"><h1>Story {i}</h1><p>What happened on day {i} of the journey.</p>'
                f'<p>Share this story with friends</p><div class="byline-card">Written by our newsroom</div></article>')

    def plain(i):
        return f"<div>Our site</div><div class='text'><p>Story {i}</p><p>What happened on day {i}.</p></div>"

    pages = [("a", marked(i)) for i in range(6)] + [("copies", f"{plain(min(i, 3))}<nav>{i}</nav>") for i in range(12)] + [("two", plain(i)) for i in range(2)]
    # A text revised in one word of many.
    body = "".join(f"<p>Paragraph {'abcdefghijklmnop'[i]} of a text that was revised once.</p>" for i in range(16))
    pages += [("revised", f"<div>{body}<p>{word}</p></div>") for word in ("old", "new")]
    got = _texts(spark, pages)
    assert got[:6] == [f"Story {i}\nWhat happened on day {i} of the journey." for i in range(6)]
    assert got[6:18] == [f"Story {min(i, 3)}\nWhat happened on day {min(i, 3)}." for i in range(12)]
    assert got[18:20] == [f"Story {i}\nWhat happened on day {i}." for i in range(2)]
    assert [t.count("\n") for t in got[20:]] == [16, 16]


def test_repeated_values_are_no_template(spark):
    pages = [("shop", f"<h1>Item {i}</h1><table><tr><td>Colour of item<td>{'Red' if i % 3 else 'Blue'}<tr><td>Weight<td>{i} kg</table>") for i in range(9)]
    assert _texts(spark, pages) == [f"Item {i}\n{'Red' if i % 3 else 'Blue'}\n{i} kg" for i in range(9)]


def test_shards_are_even_and_gapless(spark, odd_documents, no_documents):
    rng = random.Random(5)
    texts = ["hot copy of one text"] * 1000 + ["w " * rng.randint(1, 200) + str(i) for i in range(2000)]
    rows = sharded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 1, zlib.crc32(t.encode())) for i, t in enumerate(texts)}
    assert len(rows) == 3000 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in sharded(odd_documents).where("doc_id in (1, 2)").collect()} == {1} and sharded(no_documents).count() == 0
