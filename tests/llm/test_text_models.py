"""Text operators: exact round trips, equality with the tokenizer libraries, and accuracy on held-out rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.llm import language, packing, pieces, pseudolikelihood, rollups, toxicity, urls
from tests.conftest import data_root

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = ["It's THEY'RE 'stuff '' x'ry 12ab3 !!'s don't", "ΑΣ ΣΑΣ İI é e\u0301a", "日本語 123 \x1c \x85z", "", "'", "a <|endoftext|> b", "tab\t\nline ▁ x  y ", "😀" * 40 + "z" * 200]


def test_packing_places_every_token_once(spark, mid_dir):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**9 + i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string"))
    rows = packing.pack(docs, path).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    found = {doc_id: [] for doc_id in texts}
    sequences = {}
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == len(found[row["doc_id"]]) and len(row["ids"]) == 4 * row["length"]
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for doc_id, text in texts.items():
        assert found[doc_id] == [*plain.encode(text, add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size <= packing.LENGTH and size & (size - 1) == 0


def test_assignment_balances_cost():
    sizes = [1000] * 8 + [10] * 48
    placed = packing.assign(sizes, [2120] * 4)
    load = Counter()
    for _, _, size, sequence, _ in placed:
        load[sequence] += packing.cost(size)
    assert sum(size for _, _, size, _, _ in placed) == sum(sizes)
    assert max(load.values()) - min(load.values()) <= packing.cost(1000)


def test_packed_query_checksums(spark, small_dir):
    row = packing.packed_documents(spark, small_dir).orderBy("doc_id", "start").first()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = packing.pack(docs, f"{FOLDER}/word_bpe_49k.json").orderBy("doc_id", "start").first()["ids"]
    assert row["ids_crc32"] == zlib.crc32(ids)


def test_pieces_decode_to_the_text(spark, mid_dir):
    path = f"{FOLDER}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**9 + i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string"))
    encoded = pieces.encode_pieces(docs, path)
    assert pieces.decode_pieces(encoded, path).where("decoded != text").count() == 0
    again = pieces.encode_pieces(docs.repartition(3), path)
    assert encoded.select("doc_id", "ids").exceptAll(again.select("doc_id", "ids")).isEmpty()


def test_pieces_are_drawn_by_weight():
    known = pieces.pieces(f"{FOLDER}/piece_bpe_32k.model")
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    weights = {}

    def split(rest, before, weight):
        if not rest:
            weights[before] = weight
        for size in range(1, len(rest) + 1):
            piece = model.piece_to_id(rest[:size])
            if piece and not model.is_byte(piece):
                split(rest[size:], (*before, piece), weight / (pieces.SHIFT - model.get_score(piece)))

    split("▁shoun", (), 1.0)
    n = 50_000
    ids, at = known.encode(["shoun"] * n, np.arange(n))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:]))
    total = sum(weights.values())
    for way, weight in weights.items():
        share = weight / total
        assert abs(drawn[way] / n - share) < 5 * np.sqrt(share / n) + 1e-4


def test_no_run_is_cut():
    """Pieces of several spaces are drawn, and pieces cross every place of a long run without spaces."""
    known = pieces.pieces(f"{FOLDER}/piece_bpe_32k.model")
    ids, at = known.encode(["x" + " " * 40 + "y"] * 50, np.arange(50))
    spaces = [known.size[i] for i in ids if bytes(known.text[known.at[i] : known.at[i] + known.size[i]]).isspace()]
    assert max(spaces) > 8
    ids, at = known.encode(["the" * 400] * 300, np.arange(300))
    crossed = np.zeros(1201, int)
    for a, b in zip(at[:-1], at[1:]):
        ends = np.cumsum(known.size[ids[a:b]])
        assert ends[-1] == 1201
        crossed[np.setdiff1d(np.arange(1201), ends)] += 1
    assert (crossed[3:1200] > 0).all()


def test_language_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.98
    assert found.where("score < 0 or score > 1").isEmpty()


def test_language_of_texts_without_letters(spark):
    rows = [(1, None, "en"), (2, "12 !?", "en"), (3, "the cat and the dog", "en"), (4, "le chat et le chien", "fr")]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {1: "und", 2: "und", 3: "en", 4: "fr"}


def test_toxicity_of_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_root()}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    test = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = toxicity.score_toxicity(docs, labels.where(~test)).join(labels.where(test).withColumnRenamed("toxic", "label"), "doc_id")
    bad, caught, clean, wrong = found.agg(
        F.sum("label"), F.sum((F.col("toxic") & (F.col("label") == 1)).cast("int")),
        F.sum(1 - F.col("label")), F.sum((F.col("toxic") & (F.col("label") == 0)).cast("int")),
    ).first()
    assert caught >= 0.85 * bad and wrong <= 0.01 * clean


def test_kinds_of_abuse_are_learned_from_the_labels(spark):
    """Words that nobody listed mark three kinds of abuse; a word of both toxic and clean texts marks none."""
    draw = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("ane", "ilo", "uru", "eta", "oso", "ima", "uwe", "apo")]
    kinds, rows = [["zorble", "quatch"], ["vrimp", "snarg"], ["plonk", "trund"]], []
    for i in range(900):  # made-up texts and insults, of which a text has one or both of a kind
        text = [*draw.choice(words, 12), *(["often"] if i % 3 == 0 else [])]
        if i % 5 == 0:
            text += kinds[i // 5 % 3][i // 15 % 3 == 1 : 2 - (i // 15 % 3 == 2)]
        rows.append((i, " ".join(draw.permutation(text)), int(i % 5 == 0)))
    new = [(1000, "Bane ZORBLE dilo", 1), (1001, "furu snarg", 1), (1002, "often geta koso", 0), (1003, None, 0), (1004, "dima " * 50_000 + "quatch zorble", 1)]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id < 1000")).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [r["toxic"] for r in found] == [bool(x) for *_, x in new]
    chain = toxicity.learn(docs, docs.where("doc_id < 1000"))
    kind = lambda word: chain.kinds[np.searchsorted(chain.wanted, toxicity.text_features([word])[0][0])]
    assert kind("zorble") == kind("quatch") != kind("vrimp") == kind("snarg") != kind("plonk") == kind("trund")


def test_rollups_follow_every_change(spark, tmp_path):
    rows = lambda values: spark.createDataFrame(values, "doc_id long, source string, lang string, tokenizer string, tokens long")
    store = rollups.RollupStore(spark, str(tmp_path / "rollups"))
    assert store.totals().count() == 0
    first = rows([(1, "a", "en", "t", 5), (2, "a", "en", "t", 7), (3, "b", None, "t", 1)])
    assert store.commit("monday", rollups.changes(first))
    assert not store.commit("monday", rollups.changes(first))
    revised = rollups.changes(rows([(2, "a", "en", "t", 10), (4, "a", "en", "u", 2)]), rows([(2, "a", "en", "t", 7), (3, "b", None, "t", 1)]))
    assert store.commit("tuesday", revised)
    spark.createDataFrame([("a", "en", "t", 9, 9)], rollups.DELTAS).write.parquet(f"{store.path}/deltas/attempt=stopped")
    assert sorted(map(tuple, store.totals().collect())) == [("a", "en", "t", 2, 15), ("a", "en", "u", 1, 2)]


def test_runs_of_white_space_count_as_the_library_counts_them(monkeypatch):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    texts = ["a" + gap * n + after for gap in (" ", "\n", "\u3000", " \n") for n in (4, 5, 9) for after in ("", "b", "\n1", "'s  x")]
    expected = [len(rollups.encoding(path).encode_ordinary(x)) for x in [*texts, " " * 9]]
    monkeypatch.setattr(rollups, "RUN", 5)
    monkeypatch.setattr(rollups, "SPACES", rollups.re.compile(rollups.SPACES.pattern.replace("100000", "5")))
    assert [rollups.token_count(x, path) for x in [*texts, " " * 9]] == expected


def test_a_million_spaces_get_a_count(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x", "s", "en")], "doc_id long, text string, source string, lang string")
    assert rollups.count_tokens(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").first()["tokens"] == 1_000_000


def _learned(entry, counts, rounds):
    known, odds = pseudolikelihood.vocabulary(np.arange(len(counts), dtype=np.uint64), counts, np.zeros(pseudolikelihood.GROUPS, np.int64))
    weights = pseudolikelihood.first_weights(known, odds)
    squares, uses = np.ones_like(weights), np.zeros(len(weights), np.int64)
    for _ in range(rounds):
        pseudolikelihood.learn(entry, known, weights, squares, uses)
    return known, weights


@pytest.mark.parametrize("gap", [0, 1])
def test_network_learns_from_both_sides(gap):
    rng = np.random.default_rng(0)
    rows = np.zeros((3000, 5 + 2 * gap), np.int64)  # the token between two others is their larger one
    left, middle, right = 1, 2 + gap, 3 + 2 * gap
    rows[:, [left, right]] = np.repeat(rng.integers(1, 20, (300, 2)), 10, 0)
    rows[:, middle] = rows[:, [left, right]].max(1)
    entry = np.concatenate([[0, 0], rows.reshape(-1), [0, 0]])
    counts = np.bincount(entry, minlength=20)[1:]
    known, weights = _learned(entry, counts, 150)
    at = np.flatnonzero(np.flatnonzero(entry) % rows.shape[1] == (middle + 2) % rows.shape[1])
    log_p = pseudolikelihood.log_probabilities(entry, known, weights)[at]
    share = np.bincount(rows[:, middle]) / len(rows)
    blind = (share[share > 0] * np.log(share[share > 0])).sum()
    assert log_p.mean() > 0.5 * blind


def test_probabilities_of_all_entries_sum_to_one():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 1000, 300)
    known, weights = _learned(np.concatenate([[0, 0], rng.integers(1, 301, 5000), [0, 0]]), counts, 3)
    entry = np.array([[0, 0, 7, 9, x, 200, 31, 0, 0] for x in range(1, 301)]).reshape(-1)
    log_p = pseudolikelihood.log_probabilities(entry, known, weights).reshape(300, 5)
    assert np.isclose(np.exp(log_p[:, 2]).sum(), 1, atol=1e-3)


def test_training_follows_the_slope_of_the_log_probability():
    rng = np.random.default_rng(1)
    texts = [rng.integers(1, 201, n) for n in (1, 2, 0, 40, 150)]
    entry = np.concatenate([[0, 0], *[np.append(x, [0, 0]) for x in texts]])
    known, weights = _learned(entry, np.bincount(entry, minlength=201)[1:] + 1, 2)
    after, squares = weights.copy(), np.full_like(weights, 1e6)
    uses = np.zeros(len(weights), np.int64)
    pseudolikelihood.learn(entry, known, after, squares, uses)
    slope = (after - weights) * 1e3 / pseudolikelihood.RATE
    top = 1 + len(known.depth) + pseudolikelihood.INPUTS
    for row in [0, *rng.choice(entry[entry > 0], 5), top - 1, top, len(weights) - 100, len(weights) - 1]:
        column = rng.integers(pseudolikelihood.WIDTH)
        moved = np.stack([weights, weights])
        moved[:, row, column] += np.float32([0.02, -0.02])
        up, down = (pseudolikelihood.log_probabilities(entry, known, x).sum() for x in moved)
        assert np.isclose(slope[row, column], (up - down) / 0.04, rtol=0.02, atol=0.02)


def test_scores_tell_rare_words_from_random_letters(spark):
    # Made-up texts: the last one has random letters in place of the rarer words.
    texts = ["the cat sat on the mat"] * 40 + ["the walrus sat on the carpet"] * 3 + ["the qzjxkv sat on the wvkqjz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {row["doc_id"]: row["log_likelihood"] for row in pseudolikelihood.score_texts(docs).collect()}
    assert scores[0] > scores[40] > scores[43] + 1
    again = pseudolikelihood.score_texts(docs.repartition(5)).collect()
    assert all(np.isclose(row["log_likelihood"], scores[row["doc_id"]]) for row in again)


def test_score_is_the_sum_over_tokens(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = pseudolikelihood.score_texts(docs)
    assert found.where("log_likelihood > 0 or n_tokens < 0").isEmpty()
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    for row in found.limit(50).collect():
        _, _, at = pseudolikelihood.tokens([texts[row["doc_id"]] or ""])
        assert row["n_tokens"] == at[-1]


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://A.Example.ORG/en/12?x#y", "a.example.org", "/en/12", "example.org/en/1"),
        ("x://example.org/es/", "example.org", "/es/", "example.org/es/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org", "example.org", "", None),
        ("http://a.com/fr/1://b", "a.com", "/fr/1://b", "com/fr/"),
        ("http://a.com?/de/", "a.com", "", None),
        ("http://a.net/de/\nx", "a.net", "/de/\nx", None),
    ],
)
def test_url_parts_and_rules(spark, url, host, path, rule):
    df = spark.createDataFrame([(url,)], "url string").select(urls.host_of(F.col("url")).alias("h"), urls.path_of(F.col("url")).alias("p"))
    row = df.select("h", "p", urls.rule_of(F.col("h"), F.col("p"), urls.RULES).alias("r")).first()
    assert (row["h"], row["p"], row["r"] and row["r"]["rule"]) == (host, path, rule)


def test_joined_host_names(spark):
    costs = {"cheap": 5.0, "pills": 6.0, "che": 6.0, "ap": 6.0, "news": 4.0}
    assert urls.split_words("cheappills", costs, 20.0) == ["cheap", "pills"]
    assert urls.split_words("xqnewszz", costs, 20.0) == ["xq", "news", "zz"]
    pages = [(i, f"http://{name}.net/en/{i}") for i, name in enumerate(["cheappills", "bestcasinowin", "dailynews", "weather", "gardennews"])]
    texts = spark.createDataFrame([("daily news about the best weather in a garden win",)] * 9, "text string")
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), texts).orderBy("page_id").collect()
    assert [row["verdict"] for row in found] == ["block", "block", "allow", "allow", "allow"]


def test_rare_words_split_names_too(spark):
    """Two words that occur once among 60,000 others, late in the alphabet, are still found in a joined name."""
    words = [f"{a}{b}{c}{d}" for a in "abcdefghij" for b in "abcdefghijklmnopqrst" for c in "abcdefghijklmno" for d in "abcdefghijklmnopqrst"]
    texts = spark.createDataFrame([(" ".join(words * 2),), ("zymurgy zwieback",)], "text string")
    addresses = spark.createDataFrame([("zymurgyzwieback.net", "/Zwieback9zymurgy"), ("", "")], "host string, path string")
    found = {row["host"]: row["words"] for row in urls.address_words(addresses, texts).collect()}
    assert found[""] == [] and found["zymurgyzwieback.net"][:2] == ["zymurgy", "zwieback"]
    assert found["zymurgyzwieback.net"][-2:] == ["/zwieback", "/zymurgy"]


def test_unwanted_words_in_paths(spark):
    paths = ["casino/poker", "casinopoker", "garden/news", "gardennews", "weather"]
    pages = [(i, f"http://daily.net/{path}") for i, path in enumerate(paths)]
    texts = spark.createDataFrame([("daily news about the best weather in a garden",)] * 9, "text string")
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), texts).orderBy("page_id").collect()
    assert found[1]["words"] == ["daily", "net", "/casino", "/poker"]
    assert [row["verdict"] for row in found] == ["block", "block", "allow", "allow", "allow"]
