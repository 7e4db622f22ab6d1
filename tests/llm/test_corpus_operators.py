"""Corpus operators on small made-up texts: against brute force, round trips and held-out rows."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import exact_dedup, html_text, language_model, packing, quality_classifier, quality_rules, repeated_passages, sharding, simhash, tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
PROSE = "The river runs past the old mill, and in spring the water is high. "


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: copies, near copies, junk, empty and missing ones, one very
    long one, a missing id, a repeated row, and a column whose name operators use themselves."""
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join("".join(rng.choice(list("aeioulnrst"), 5)) + (", " if i % 9 == 0 else "") for i in range(n)) + "."
    texts = [prose(120) for _ in range(12)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + " end", "", "", None, " \t\n", PROSE * 40, "WORD!! " * 80, prose(60) + texts[2][50:450], "#$% a*** b&&& " * 30, prose(30_000)]
    rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None, None)], DOCS)


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_quality_rules_keep_prose_and_drop_junk(docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert all(got[i].kept for i in range(12))
    assert not any(got[i].kept for i in (15, 17, 19, 20))
    for i, text in _texts(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))


def test_exact_copies(docs):
    rows, groups = _texts(docs), collections.defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i is None, i))
    for r in exact_dedup.find_copies(docs).collect():
        own = next(g for g in groups.values() if any(x[2] == r.doc_id for x in g))
        assert (r.keep_id, r.group_size) == (min(own)[2], len(own))
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_near_copies_against_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rows = simhash.find_near_copies(docs, distance=12).collect()
    prints = [r["print"] & (2**64 - 1) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 12:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((r.id for r, h in zip(rows, group, strict=True) if g == h and r.id is not None), default=None) for g in group}
    assert [r["first"].id for r in rows] == [first[g] for g in group]


@pytest.mark.parametrize("group_runs", [2000, 1])
def test_repeated_passages_against_brute_force(docs, monkeypatch, group_runs):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", group_runs)
    texts = [t.encode() for _, t in _texts(docs)]
    seen = collections.Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = collections.Counter()
    for t in texts:
        gone = {k for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for k in range(i, i + 200)}
        want[hashlib.sha256(bytes(b for i, b in enumerate(t) if i not in gone)).hexdigest()] += 1
    got = repeated_passages.remove_repeats(docs, "rest string", lambda whole, kept, spans: (hashlib.sha256(kept).hexdigest(),))
    assert collections.Counter(r.rest for r in got.collect()) == want


def test_token_ids_survive_chunks_and_decode(docs, monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK", 300)
    monkeypatch.setattr(tokens, "OVERLAP", 20)
    codec = tokens.Codec(tokens.read_ranks())
    some = docs.filter("doc_id < 20").unionByName(docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit("a" * 900 + " " * 500 + "é")}))
    texts = dict(_texts(some))
    for r in tokens.encode_texts(some, tokens.read_ranks()).collect():
        assert r.ids == codec.encode(texts[r.doc_id])
        assert codec.decode(r.ids).decode() == texts[r.doc_id]


def test_packing_holds_every_token_once(docs):
    got = packing.pack_documents(docs).toPandas()
    encoder = packing.WordEncoder(packing.read_definition())
    encoder.load()
    total = sum(len(encoder.tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in _texts(docs))
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert got["length"].sum() == total and ends.max() <= packing.CAPACITY
    assert (ends - got["length"] == got["offset"]).all()


def test_evolution_improves_on_best_fit():
    rng = np.random.default_rng(0)
    sizes = [x for a, b in rng.integers(1050, 1600, (60, 2)) for x in (a, b, 4096 - a - b)]
    lengths, bins = np.array(sizes), []
    packing.best_fit(lengths, packing.falling(lengths, np.arange(len(lengths))), bins, [], 4096)
    evolved = packing.evolve(lengths, [bins], 4096, [1])
    assert len(evolved) <= len(bins) and sorted(i for b in evolved for i in b) == list(range(len(lengths)))


def test_every_group_above_its_least_number_evolves(spark, monkeypatch):
    rng = np.random.default_rng(0)
    sizes = [int(x) for a, b in rng.integers(1050, 1600, (120, 2)) for x in (a, b, 4096 - a - b)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    seen, evolve_groups = [], packing._evolve_groups

    def evolved(packed, *options):
        seen.append(packed.agg(F.countDistinct("_group"), F.min("_extra")).first())
        return evolve_groups(packed, *options)

    monkeypatch.setattr(packing, "_evolve_groups", evolved)
    assert packing.pack(pieces, group_pieces=40).count() == len(sizes)
    assert seen[0][0] > 1 and seen[0][1] == 1


def test_shards_fit_their_limit(docs):
    many = docs.unionByName(docs.filter("doc_id = 3").crossJoin(docs.sparkSession.range(200)).drop("id"))
    shards = sharding.assign_shards(many, 5000).groupBy("shard").agg(F.sum(F.octet_length(F.coalesce("text", F.lit("")))).alias("bytes"), F.count("*").alias("n"))
    assert shards.filter("bytes > 5000 and n > 1").count() == 0
    assert shards.agg(F.sum("n")).first()[0] == many.count()


def test_classifier_on_held_out_texts():
    rng = np.random.default_rng(3)
    good = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60)).encode()
    texts = [good() if i % 2 else good().replace(b" ", b"$$ ") for i in range(160)]
    labels = np.arange(160) % 2
    net = quality_classifier.train(texts[:100], labels[:100].astype(np.float32))
    assert ((net.score(texts[100:]) >= 0.5) == labels[100:]).mean() > 0.95
    assert 0 <= net.score([b""])[0] <= 1


def test_language_model_beats_word_counts(spark):
    rng = np.random.default_rng(2)
    kinds = [[f"{c}{i}" for i in range(30)] for c in "ax"]
    rows = [(i, " ".join(rng.choice(kinds[i % 2], 200))) for i in range(60)] + [(60, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = docs.filter("doc_id < 50")
    counts = language_model.count_words(train)
    vocabulary = language_model.build_vocabulary(counts, known=40)
    got = language_model.score_texts(docs, counts, vocabulary, language_model.train_weights(train, vocabulary)).toPandas().set_index("doc_id")
    plain = collections.Counter(w for i, t in rows[:50] for w in [*t.split(), None])
    total = sum(plain.values()) + 0.5 * (len(plain) + 1)
    assert got.base_score[55] == pytest.approx(sum(np.log10((plain[w] + 0.5) / total) for w in [*rows[55][1].split(), None]))
    assert got.score[50:60].sum() > got.base_score[50:60].sum()
    assert got.n_tokens[60] == 1


def _language_model(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = language_model.count_words(docs)
    return docs, counts, language_model.build_vocabulary(counts, **options)


def test_language_model_learns_from_two_words_together(spark):
    # Made up for the test: the third word follows from the two before it, and from neither alone.
    pairs = np.random.default_rng(4).integers(0, 2, (4000, 2))
    text = " ".join(f"m{a} n{b} {'az'[a ^ b]}" for a, b in pairs)
    _, _, known = _language_model(spark, [text])
    learner = language_model.Learner(np.zeros((1 << 14, language_model.CLASSES), np.float32))
    right = []
    for at, token, rows, priors, outcomes in language_model.walk(pa.array([text]), known, 1 << 14)[-1]:
        third = (at + token) % 3 == 2
        right.append(language_model.softmax(learner.weights, rows, priors, outcomes)[0][third] > np.log(0.5))
        learner.learn(rows, priors, outcomes)
    assert np.concatenate(right[6:]).mean() > 0.95


def test_language_model_tells_words_of_a_class_apart(spark):
    # Made up for the test: words that share their first eight bytes, so their class too, each after a word of its own.
    docs, counts, known = _language_model(spark, [" ".join(f"x{i % 10} beginning{i % 10}" for i in range(20_000))])
    got = language_model.score_texts(docs, counts, known, language_model.train_weights(docs, known)).first()
    assert got.score > 0.5 * got.base_score


def test_language_model_tells_long_context_words_apart(spark):
    # Made up for the test: words that share their first eight bytes, in a fixed order.
    docs, counts, known = _language_model(spark, [" ".join(f"beginning{i % 10}" for i in range(40_000))])
    got = language_model.score_texts(docs, counts, known, language_model.train_weights(docs, known)).first()
    assert got.score > 0.5 * got.base_score


def test_feature_table_follows_the_vocabulary():
    assert [language_model.table_rows(n) for n in (0, 10**6, 10**7)] == [1 << 14, 1 << 17, 1 << 21]


def test_language_model_chances_add_up_to_one(spark):
    words = [f"{c}{i}" for c in "abcdefgh" for i in range(9)]
    docs, counts, known = _language_model(spark, [" ".join(words[: n + 1]) for n in range(len(words))], known=60)
    single = spark.createDataFrame([(w,) for w in ["", *words]], "text string").withColumn("doc_id", F.col("text"))
    weights = np.zeros((64, language_model.CLASSES), np.float32)
    got = {r.doc_id: r.score for r in language_model.score_texts(single, counts, known, weights).collect()}
    # Without weights, each word has its share by count; one unseen word per class takes the rest.
    size = 0.5 * (len(known.bounds) + 1) + known.total + 0.5 * known.distinct
    plain = {r.word: np.log10((r.n + 0.5) / size) for r in counts.collect()}
    assert all(got[w] == pytest.approx(plain[w] + plain[""], abs=1e-4) for w in words)


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    page = "<nav><a href=x>Home</a></nav><div class='cookie-banner'><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>{}<p>Second.</article><aside><p>Related.</p></aside>"
    pages = spark.createDataFrame([(i, page.format(PROSE * (i + 1))) for i in range(30)] + [(30, None), (31, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[0] == f"A & B\n{PROSE.strip()}\nSecond." and got[30] == got[31] == ""


def test_short_blocks_of_pages_without_article_element():
    # A page made up for the test.
    page = f"<body><div class=menu><p>Home</p></div><div><h2>The mill</h2><p>{PROSE * 2}</p><p>It is old.</p><ul><li>Wheel</li></ul></div><div><p>Imprint</p></div></body>"
    nodes, texts = html_text.parse(page)
    labels = html_text.clear_cases(nodes)
    assert [text for at, text in texts if labels[at] > 0.5] == ["The mill", (PROSE * 2).strip(), "It is old.", "Wheel"]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.judge(none).count() == exact_dedup.find_copies(none).count() == simhash.find_near_copies(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == packing.pack_documents(none).count() == sharding.assign_shards(none, 10).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, ""), docs
        assert docs.columns == before.columns
    assert docs.count() >= 11
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 11
