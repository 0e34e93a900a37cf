"""Lists on made-up pages: those of the article stay, lists of links go."""

from meterlens.llm.main_text import extract

LEAD = "<p>The recipe is old, simple and cheap, and most kitchens have what it needs.</p>"
END = "<p>Stir everything well, wait for an hour, and bake it until the top is brown.</p>"


def page(box):
    return f"<html><body><article><h1>Bread</h1>{LEAD}{box}{END}</article></body></html>"


def test_a_plain_list_in_a_box_of_its_own_stays():
    text = extract(page("<div><ul><li>Flour</li><li>Salt, see <a href='/s'>note</a> on kinds</li></ul></div>"))
    assert text.split("\n")[2:4] == ["Flour", "Salt, see note on kinds"] and len(text.split("\n")) == 5


def test_a_list_of_links_goes():
    text = extract(page("<div><ul><li><a href='/a'>More bread</a></li><li><a href='/b'><b>Cakes</b></a></li></ul></div>"))
    assert "More bread" not in text and "Cakes" not in text and len(text.split("\n")) == 3
