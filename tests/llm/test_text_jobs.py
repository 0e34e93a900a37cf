"""Text jobs on small invented rows, odd ones among them, against brute force and round trips."""

import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.llm import language_id, main_text, mixing, ngram_join, pieces, quality, surrogates, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, key string"


def documents(spark, texts, **columns):
    """Documents with columns whose names the jobs use for themselves."""
    rows = [
        (i, text, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], 0, "x", "y")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    """Invented texts: near copies with changed words, repeated rows, null, empty, blank and very long ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 9, 20, 60, 200, 200, 5000)]
    texts = [None, "", " \n\t", "One", "one two", "ONE TWO", *base, *base]
    for text in base[2:]:
        for changes in (1, 2, 6):
            changed = text.split()
            for at in rng.sample(range(len(changed)), changes):
                changed[at] = "new"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, odd_texts, words, percent):
    sets = []
    for text in odd_texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r for r in ngram_join.near_copies(documents(spark, odd_texts), words, percent).collect()}
    assert [found[i].component_id for i in range(len(sets))] == group
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    kept = ngram_join.drop_near_copies(spark, documents(spark, odd_texts), "")
    if percent == 80:
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_jobs_take_empty_tables(spark):
    none = documents(spark, [])
    assert ngram_join.near_copies(none).count() == 0
    assert mixing.queue(none).count() == 0
    assert mixing.mix_documents(spark, none, "").count() == 0
    assert surrogates.mask_documents(spark, none, "").count() == 0
    assert language_id.keep_identified(spark, none, "").count() == 0


def test_targets_are_shared_by_weight_up_to_three_times_a_source():
    found = mixing.targets({"b": 100, "a": 10, "c": 100, None: 0})
    assert found == {"a": 30.0, "b": pytest.approx(120.0), "c": pytest.approx(60.0), None: 0.0}


def test_mix_takes_what_targets_say(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "b", "b", "b", None]) for _ in range(600)]
    docs = documents(spark, ["w " * rng.randint(0, 9) for _ in sources], source=sources)
    rows = mixing.queue(docs).collect()
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert sum(r["size"] * r.times for r in mine) == pytest.approx(mine[0].target, abs=10)
    assert max(r.times for r in rows) <= 3
    mixed = mixing.mix_documents(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in rows)


def test_columns_with_names_that_jobs_use_pass_unchanged(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": "ba be", "cyrillic": "ба бе"})
    names = ["time", "row_key", "attempts", "names_here", "mention_row", "others", "doc"]
    # Invented persons, enough of them for surrogates to collide.
    docs = documents(spark, [f"Mr Q{a}{b} wrote a letter." for a in "aeiou" for b in "klm"])
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for stage in (surrogates.mask_documents, mixing.mix_documents):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and found.count() > 0
        assert found.where(" OR ".join(f"{name} <> concat('{name}', doc_id)" for name in names)).count() == 0


def test_languages_by_profile(spark):
    # Invented sentences, repeated so that profiles have something to count.
    english, german = "the weather is nice and the house is old", "das wetter ist schön und das haus ist alt"
    docs = documents(spark, [english, german, None, "", "123 !", "the old house", "das alte haus"], lang=["en", "de", "en", "en", None, None, None])
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_profiles(docs)).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_clause_grammar_tells_who_is_insulted():
    scorer = toxicity.Scorer(["idiot"], {v: a / (a + b) for v, (a, b) in toxicity.PRIOR.items()}, 0.05)
    verdicts = {  # Invented remarks.
        "You are an idiot.": "insult to target",
        "What an idiot!": "insult",
        "You are not an idiot.": "denied",
        "She said he was an idiot.": "reported",
        "I will hurt you.": "threat",
    }
    for text, verdict in verdicts.items():
        assert list(scorer.verdicts(text)) == [verdict], text
    assert scorer.score("To kill time, read.") == scorer.score(None) == 0.05


def test_stems_are_learned_from_labels():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["river", "stone", "cloud", "green"], k=20)) for _ in range(200)]
    toxic = np.arange(200) % 8 == 0
    texts = [f"{t} blargh{i % 5}ish" if bad else t for i, (t, bad) in enumerate(zip(texts, toxic, strict=True))]
    scorer = toxicity.learn(texts, toxic)
    assert [scorer.score(t) >= 0.5 for t in texts] == toxic.tolist()


def test_quality_is_learned_without_bad_examples():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (900, 3)), rng.normal(4, 1, (300, 3))
    model = quality.fit(good[:400], np.concatenate((good[400:], bad[:150])), 500 / 650)
    assert (model.score(good[400:]) >= quality.PASS).mean() > 0.95
    assert (model.score(bad[150:]) < quality.PASS).mean() > 0.95


def test_surrogates_keep_format_identity_and_other_text(spark):
    texts = [  # Invented persons and numbers.
        "Mail Bob.42@mail8.example.com or BOB.42@MAIL8.EXAMPLE.COM, card 4111 1111 1111 1111 = 4111111111111111.",
        "Mrs. Anna Smith met Mr Smith; password=b7db7aa4a5fcc783 at 10.2.3.255, +1 (938) 555-0822",
        None, "", "Nothing here: 12345, 3.14.",
    ]
    found = {r.doc_id: r.text for r in surrogates.mask_documents(spark, documents(spark, texts), "", "secret").collect()}
    assert [found[i] for i in (2, 3, 4)] == texts[2:]
    mail = re.findall(r"\S+@[\w.]+\w", found[0])
    spaced, plain = re.search(r"card (.*) = (\d+)", found[0]).groups()
    assert mail[0].lower() == mail[1].lower() != "bob.42@mail8.example.com"
    assert spaced.replace(" ", "") == plain != "4111111111111111" and spaced[4] == " "
    names = re.search(r"^Mrs\. (\w+) (\w+) met Mr (\w+); password=", found[1]).groups()
    assert names[0] in surrogates.GIVEN["female", "latin"] and names[1] == names[2] != "Smith"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", found[1]) and "555-0822" not in found[1]


def test_every_title_and_label_is_noticed(spark):
    """None of these invented texts has a digit, an at sign or an equals sign."""
    titles = surrogates.TITLES.split("|")
    labels = ["token", "PassWord", "PASSWD", "sEcret", "api_key", "Api-Key", "APIKEY"]
    texts = [f"{title} Dupont a écrit." for title in titles] + [f"my {label} : abcdefghij" for label in labels]
    found = surrogates.mask_documents(spark, documents(spark, texts), "", "secret").collect()
    assert [r.text for r in found if "Dupont" in r.text or "abcdefghij" in r.text] == []


def test_whole_names_are_replaced_wherever_they_are_repeated(spark):
    texts = [  # Invented persons.
        "Mr John Smith resigned. Smith said so, and SMITH's wife too. The blacksmith Smithson stayed.",
        "Herr Dr. Johann Sebastian Bach und Mrs Anna van Dyke. Dyke und Bach gingen.",
        "Petrow came. Mr J. R. Petrow left with Frau von der Leyen.",
    ]
    found = {r.doc_id: r.text for r in surrogates.mask_documents(spark, documents(spark, texts), "", "secret").collect()}
    first = re.fullmatch(r"Mr \w+ (\w+) resigned. (\w+) said so, and (\w+)'s wife too. The blacksmith Smithson stayed.", found[0])
    assert first and first[1] == first[2] == first[3].capitalize() != "Smith" and first[3].isupper()
    second = re.fullmatch(r"Herr Dr. \w+ \w+ (\w+) und Mrs (\w+) van (\w+). (\w+) und (\w+) gingen.", found[1])
    assert second and second[1] == second[5] and second[3] == second[4] and second[2] in surrogates.GIVEN["female", "latin"]
    third = re.fullmatch(r"(\w+) came. Mr J. R. (\w+) left with Frau von der (\w+).", found[2])
    assert third and third[1] == third[2]
    assert not re.search("Johann|Sebastian|Bach|Anna|Dyke|Petrow|Leyen", found[1] + found[2])


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    """With two syllables there are few family names, so many persons collide at first."""
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": "ba be", "cyrillic": "ба бе"})
    names = [f"Q{a}{b}" for a in "aeiou" for b in "klmnp"]
    docs = documents(spark, [f"Mr {name} wrote." for name in names])
    found = [r.text for r in surrogates.replace_entities(docs, "k").collect()]
    assert len(set(found)) == len(names)


def test_persons_of_one_family_stay_apart(spark):
    """More invented given names than there are surrogates to begin with."""
    names = [f"{a}{b}" for a in ("Jo", "Pa", "Ti") for b in ("hn", "ul", "m", "rik", "sse")]
    docs = documents(spark, [f"Mr {name} Smith wrote." for name in names])
    found = [r.text.split() for r in surrogates.replace_entities(docs, "k").collect()]
    assert len({x[1] for x in found}) == len(names) and len({x[2] for x in found}) == 1


def test_main_text_leaves_out_what_is_no_article():
    page = """<html><head><title>x</title><style>p{}</style></head><body><nav><li>Home<li>News</nav>
    <div class="cookie-notice">We use cookies, as everybody does.</div><article><h1>Title &amp; more</h1>
    <p>First   paragraph, with<br>a break.<p>Second &lt;one&gt;.<script>var t="</p>";</script></article>
    <div id="comments"><p>Great post, thanks a lot, I enjoyed it.</p></div><footer>&copy; me</footer>"""
    assert main_text.extract(page) == "Title & more\nFirst paragraph, with a break.\nSecond <one>."
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<p></p>") == ""
    assert main_text.extract("a < b") == "a < b"


SENTENCES = " ".join(["This goes on for a while, with commas, and then it ends."] * 4)


def test_names_of_wrappers_do_not_hide_an_article():
    side = '<div class="sidebar"><p>Read this too.</p></div><footer>me</footer>'
    page = f'<div class="content with-sidebar"><article><h1>Title</h1><p>{SENTENCES}</article>{side}</div>'
    assert main_text.extract(page) == f"Title\n{SENTENCES}"
    page = f'<nav><li>Home</nav><div class="elementor-widget"><p>{SENTENCES}<p>{SENTENCES}</div>{side}'
    assert main_text.extract(page) == f"{SENTENCES}\n{SENTENCES}"
    page = f'<article><p>{SENTENCES}</article><div id="comments">{f"<p>{SENTENCES}" * 9}</div>'
    assert main_text.extract(page) == SENTENCES


def test_all_content_is_kept_and_poor_blocks_inside_are_not():
    page = f"<div><h1>Title</h1><p>Lead</p><div>{f'<p>{SENTENCES}' * 3}</div></div>"
    assert main_text.extract(page).split("\n") == ["Title", "Lead", *[SENTENCES] * 3]
    page = f"<section>{f'<p>{SENTENCES}' * 6}</section><section><p>{SENTENCES}</section>"
    assert main_text.extract(page).split("\n") == [SENTENCES] * 7
    page = f'<main><h1>Title</h1><article><p>{SENTENCES}<div class="x1"><a>Buy now</a></div><p>{SENTENCES}</article></main>'
    assert main_text.extract(page).split("\n") == ["Title", SENTENCES, SENTENCES]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.Vocabulary.load(pieces.model_path())


def test_pieces_round_trip(spark, vocabulary):
    texts = [None, "", " ", "a  b ", "\na\tb\n", "日本 é ▁a ▁", "🙂 the\r\nend", "x" * 5000]
    for row in pieces.encode_texts(documents(spark, texts), vocabulary).collect():
        assert (row.ids and pieces.decode(row.ids, vocabulary)) == texts[row.doc_id]
        for other in row.next_best or []:
            ids = list(row.ids)
            for change in reversed(other.changes):
                ids[change.at : change.at + change.length] = change.ids
            assert pieces.decode(ids, vocabulary) == texts[row.doc_id] and other.score <= row.score


def test_frequent_words_are_single_pieces(vocabulary):
    from sentencepiece import SentencePieceProcessor

    text = "The international conference on electricity markets was postponed because of heavy storms in the region."
    ids = pieces.Encoder(vocabulary).encode(text)[0]
    assert "▁international" in [vocabulary.pieces[i] for i in ids]
    assert len(ids) <= len(SentencePieceProcessor(model_file=pieces.model_path()).encode(text))


def test_n_best_matches_all_segmentations(vocabulary):
    rng = random.Random(4)
    for _ in range(50):
        word = pieces.BLANK + "".join(rng.choices("theandio🙂", k=rng.randint(1, 8)))
        scores = []
        for cuts in range(1 << (len(word) - 1)):
            places = [0, *(i + 1 for i in range(len(word) - 1) if cuts >> i & 1), len(word)]
            edges = [vocabulary.edges.get(word[a:b]) or (b - a == 1 and vocabulary.spelled) for a, b in pairwise(places)]
            if all(edges):
                scores.append(sum(score for _, score in edges))
        found = [score for score, _ in pieces.n_best(word, vocabulary, 4)]
        assert found == pytest.approx(sorted(scores, reverse=True)[:4])


def test_stages_return_documents(spark, odd_texts):
    docs = documents(spark, odd_texts)
    kept = language_id.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
