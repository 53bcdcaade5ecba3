"""Text that recurs in a site's articles, and pages wrapped in forms. All pages are made up."""

import pytest

from seisflow.llm.html_text import extracted

DISHES = ["soup", "bread", "stew", "salad", "cake", "pasta", "curry", "pie"]


def recipe(dish, around="article"):
    return (f"<body><nav><a>Home</a></nav><{around}><h1>My {dish}</h1><p>Why this {dish} is worth the time it takes.</p>"
            f"<h2>Ingredients</h2><ul><li>One {dish} bowl</li><li>Salt</li><li>Two cups of {dish} mix</li></ul>"
            f'<p class="x7">Tell your friends about us</p>'
            f"<section><h2>Method</h2><p>Stir the {dish} well.</p></section>"
            f'<div class="q1"><h4>About the author</h4><p>Kim writes about food for this site.</p></div></{around}><footer>Imprint</footer></body>')


def texts(spark, pages):
    rows = [(i, f"https://food.example/{i}", page) for i, page in enumerate(pages)]
    found = extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("around", ["article", "div"])
def test_recurring_headings_stay_and_boxes_go(spark, around):
    assert texts(spark, [recipe(d, around) for d in DISHES]) == [
        f"My {d}\nWhy this {d} is worth the time it takes.\nIngredients\nOne {d} bowl\nSalt\nTwo cups of {d} mix\nMethod\nStir the {d} well." for d in DISHES]


@pytest.mark.parametrize("around", ["article", "div"])
def test_a_form_around_the_page_does_not_exclude_it(spark, around):
    login = '<form action="/login"><label>Name</label><input name="n"><p>Forgot it?</p><button>Log in</button></form>'
    page = f'<body><form id="aspnetForm" method="post"><nav>Menu</nav><{around}><h1>News</h1><p>What happened today, in full.</p></{around}></form></body>'
    assert texts(spark, [page, f"<body>{login}<{around}><p>The only article here.</p></{around}></body>"]) == ["News\nWhat happened today, in full.", "The only article here."]
