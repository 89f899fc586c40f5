"""Operators that work on one text or one group at a time.

All texts, chat turns and insults here are made up for the tests.
"""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from cinerank.llm import byte_pairs, fingerprints, language_id, preferences, sharding, toxicity
from cinerank.llm.html_text import main_text

DOCS = "doc_id long, text string, key string, node long"


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.load_codec()


def test_perfect_hash_finds_its_keys_and_no_others():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_pairs.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(5000))
    assert table.find(b"x") == -1 and byte_pairs.PerfectHash([]).find(b"x") == -1


def test_codec_agrees_with_tiktoken_and_decodes_to_the_text(codec):
    peer = tiktoken.Encoding("peer", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks,
                             special_tokens={})
    draw = random.Random(4)
    texts = ["", " ", "\n\n a", "it's 12345  — “q”…\n\n z ", "ß漢字🙂 é \x00", "x" * 3000, "a  b \t c"]
    texts += ["".join(draw.choices("ab Zé\n\t'1!漢", k=200)) for _ in range(200)]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == peer.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    assert len(codec.encode(None)) == 0


def test_long_text_is_encoded_in_parts(codec, monkeypatch):
    text = "some words, again. " * 60_000
    monkeypatch.setattr(byte_pairs, "PIECES_AT_ONCE", 1000)
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_ids_leave_a_task_in_small_batches(codec, monkeypatch):
    monkeypatch.setattr(byte_pairs, "TEXTS_AT_ONCE", 3)
    texts = ["one", None, "", "two three", "four", "five, six", "seven"]
    batches = list(byte_pairs.encoded_batches(codec, pa.array(texts)))
    assert [len(b) for b in batches] == [3, 3, 1]
    assert [ids for b in batches for ids in b.to_pylist()] == [codec.encode(t).tolist() for t in texts]


def test_text_column_becomes_token_ids(spark, codec):
    rows = [(i, None if i % 7 == 0 else f"text number {i}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    found = docs.select("text", byte_pairs.encode_text(spark, codec, F.col("text")).alias("ids")).collect()
    assert len(found) == 2000 and all(r["ids"] == codec.encode(r["text"]).tolist() for r in found)


def test_language_backs_off_to_letters_and_rejects_text_without_any(spark):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "en"), ("x", None)]
    model = language_id.fit_language_model(spark.createDataFrame(rows * 5, "text string, lang string"))
    scorer = language_id.TextScorer(model)
    assert scorer.identify("the garden")[0] == "en"
    assert scorer.identify("gartenhaus")[0] == "de"  # an unseen word
    assert scorer.identify("漢字")[0] in ("de", "en")
    assert [scorer.identify(t) for t in (None, "", "12 !", "½ ² ①")] == [("und", 0.0)] * 4
    nothing = language_id.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert language_id.TextScorer(nothing).identify("word") == ("und", 0.0)


def shingles(text, size=5):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_fingerprints_of_short_texts_are_exact(spark):
    base = " ".join(f"w{i}" for i in range(60))
    pairs = [(base, base), (base, base[:150] + " other words here now"), ("a b", "a b"), ("a b", "a c"),
             ("", None), ("a", "")]
    got = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.resemblance(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))),
        fingerprints.distinct_shingles(fingerprints.fingerprint(F.col("a")))).collect()
    for (a, b), (near, distinct) in zip(pairs, got, strict=True):
        x, y = shingles(a or ""), shingles(b or "")
        assert near == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)
        assert distinct == len(x)


def test_fingerprints_of_long_texts_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(6000)]
    whole, half = " ".join(words), " ".join(words[:3000])
    df = spark.createDataFrame([(1, whole, half)], "g int, a string, b string").select(
        "g", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    row = df.select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")),
                    fingerprints.distinct_shingles(F.col("a"))).first()
    assert row[0] == pytest.approx(0.5, abs=0.12)
    assert row[1] == pytest.approx(1, abs=0.2)
    assert row[2] == pytest.approx(6000, rel=0.25)
    parts = df.select("g", F.col("a").alias("s")).union(df.select("g", "b"))
    assert fingerprints.merge_by(parts, ["g"], "s").first()["s"] == df.first()["a"]


def test_shards_hold_every_row_once_in_gapless_slots(spark):
    rows = [(i, f"text {i}", "k", i) for i in range(500)] + [(7, "same", None, 1)] * 40 + [(None, None, None, None)] * 3
    placed = sharding.shuffle_into_shards(spark.createDataFrame(rows, DOCS), 5, bucket_bytes=500).collect()
    assert sorted((r["key"] or -1, r["text"] or "") for r in placed) == sorted((r[0] or -1 if r[0] != 0 else -1, r[1] or "") for r in rows)
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shuffle_into_shards(spark.createDataFrame([], DOCS), 5).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(2000).select(sharding.shard_of(F.col("id"), 6, 1).alias("old"),
                                     sharding.shard_of(F.col("id"), 7, 1).alias("new")).collect()
    assert all(r["new"] in (r["old"], 6) for r in moved)
    assert 200 < sum(r["new"] == 6 for r in moved) < 380


def test_toxicity_weighs_misspellings_and_quotations():
    model = toxicity.ToxicityModel(["blorgface", "snarfer"])
    exact, near, quoted = (model.features(t) for t in (
        "you are a blorgface", "you are a blorgfacce", 'she said "blorgface" to them "twice"'))
    assert exact[0] > 0 and exact[1:] == [0, 0]
    assert near[1] > 0 and near[0] == 0
    assert quoted[2] > quoted[0]
    assert model.features(None) == model.features("a clean text") == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [("a clean text", 0)], [(None, 1), ("a text", None)]])
def test_texts_score_low_without_toxic_labels(spark, rows):
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(0 <= model.score(t) < 0.1 for t in ("a clean text", "", None))


def test_automaton_accepts_exactly_one_edit():
    lexicon = toxicity.Lexicon(["snarfer"])
    for word, near in {"snarfer": True, "snarfr": True, "snarrfer": True, "snbrfer": True, "xsnarfer": True,
                       "snarf": False, "snraefr": False, "": False}.items():
        assert lexicon.near(word) == near, word


def test_preferences_share_the_longest_prefix(spark):
    turns = "pair_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?")]
    chosen = start + [(1, 2, "user", "why"), (1, 3, "assistant", "because"), (2, 0, "user", "same"), (3, 0, None, None)]
    rejected = start + [(1, 2, "user", "why"), (1, 3, "assistant", "no"), (2, 0, "user", "same")]
    rows = preferences.preference_examples(spark.createDataFrame(chosen, turns),
                                           spark.createDataFrame(rejected, turns)).collect()
    assert len(rows) == 1  # equal conversations prefer nothing, and one pair lacks a side
    row = rows[0]
    assert row["shared_turns"] == 3 and row["prompt"].count("<|im_start|>") == 3
    for side, said in (("chosen", "because"), ("rejected", "no")):
        text = row[f"{side}_completion"]
        assert [text[s["start"]:s["end"]] for s in row[f"{side}_spans"]] == [said + "<|im_end|>\n"]


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title></head><body><header><a href=x>Home</a></header>
    <div class="cookie-notice">We use cookies on this site, as every other site does today.</div>
    <ul class=menu><li><a href=1>One</a></li></ul><div><h1>Title</h1>
    <p>First  paragraph&nbsp;of the article, <b>long</b> enough to surge &lt;here&gt; and further on.</p><p>Short.</p>
    <script>var x = "<p>no</p>";</script><p>Last paragraph of the article.</div>
    <div class="comments"><p>What a great post, I say so at length in this long comment.</p></div></body>"""
    assert main_text(page) == ("Title\nFirst paragraph of the article, long enough to surge <here> and further on.\n"
                               "Short.\nLast paragraph of the article.")
    assert main_text("<article><p>A.</p><aside>no</aside><p>B &amp; C") == "A.\nB & C"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


LONG = "This paragraph belongs to the article and is long enough to make the text surge on its own."


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}</body>", LONG),
    (f"<p>{LONG}</p><svg class='menu'/><p>Text after a picture.", f"{LONG}\nText after a picture."),
    (f"<div class='header'>Name of the site</div><p>{LONG}</p>", LONG),
    (f"<article><div class='header'>Headline</div><p>{LONG}</p></article>", f"Headline\n{LONG}"),
    (f"<p>{LONG}</p><ul><li class=ad>Buy<ul><li>this</li></ul>now</li><li>item</li></ul>", f"{LONG}\nitem"),
    (f"<p>{LONG}<table><tr class=ad><td>Buy<table><tr><td>this</table>now<tr><td>cell</table>", f"{LONG}\ncell"),
    (f"<p class=ad>Buy this now<p>{LONG}", LONG),
    ("<nav>Home</nav><p>A short article.</p><footer>End</footer>", "A short article."),
])
def test_main_text_of_loosely_written_pages(page, text):
    assert main_text(page) == text


def test_tokenizer_folder_is_set():
    assert os.environ["TOKENIZER_DIR"]
