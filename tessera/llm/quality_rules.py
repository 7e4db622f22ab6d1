"""Document quality by weak supervision: simple rules vote, and their votes are weighed.

Each rule votes "good" or "bad" or abstains. No rule is trusted by itself: expectation
maximisation estimates, over all documents that pass the base checks, how often each rule votes
"good", votes "bad" and abstains on good and on bad documents. The votes then combine into one
posterior probability of good quality.

Everything is DataFrame expressions. Documents are measured row by row, and the estimation works
on the table of distinct vote patterns (at most three to the power of the number of rules), so it
does not grow with the corpus.

Edge cases: a missing text counts as empty; an empty text has no words and fails the length
check; an empty table gives an empty result. Repeated rows are measured one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import BLANK, free_name, whole_text
from tessera.sources import load

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
#: First guess of how often a rule votes "bad", votes "good" and abstains, on good and on bad documents,
#: and the number of documents that this guess counts for.
FIRST_ON_GOOD, FIRST_ON_BAD, VIRTUAL = (0.02, 0.78, 0.2), (0.3, 0.5, 0.2), 2


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` (or a free name like it) of counts per text.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word windows that occur at least twice), ``n_caps``
    (runs of two capitals or more), ``n_stops`` (full stops and commas after a letter).
    """
    words, lines, windows, measures = (free_name(docs, c) for c in ("_words", "_lines", "_windows", "measures"))
    body = whole_text(text)
    pieces = F.split(body, BLANK)
    base = docs.withColumns({words: F.array_remove(pieces, ""), lines: F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))})
    w = F.col(words)
    hashes = F.when(
        F.size(w) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))),
    ).otherwise(F.array().cast("array<bigint>"))
    counts = {
        "n_words": F.size(w),
        "word_chars": F.char_length(body) - F.size(pieces) + 1,
        "n_symbols": F.size(F.split(body, r"[#*$%&|<>]")) - 1,
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _covered(F.col(windows)),
        "n_caps": F.size(F.split(body, r"\p{Lu}{2,}")) - 1,
        "n_stops": F.size(F.split(body, r"(?<=\p{Ll})[.,]")) - 1,
    }
    found = F.struct(*(c.cast("long").alias(n) for n, c in counts.items()))
    # A filter on the counts would otherwise move below them and repeat their expressions in full.
    return base.withColumn(windows, hashes).select(*docs.columns, F.explode(F.array(found)).alias(measures))


def _covered(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs at least twice in the array.

    Sorting (hash, position) brings equal windows together. The positions of those that have an
    equal neighbour, in order, each add the words that the position before has not covered.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
        marked = F.filter(s, lambda x, i: F.coalesce(same(i, i + 1), F.lit(False)) | ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i)))
        return F.sort_array(F.transform(marked, lambda x: x["i"]))

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    let = lambda value, body: F.get(F.transform(F.array(value), body), F.lit(0))
    covered = let(let(placed, repeated), total)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def base_failed(m: Column) -> Column:
    """True for texts that are too short to judge or mostly repeat themselves."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for good, 0 for bad, NULL to abstain."""
    n = F.greatest(m["n_words"], F.lit(1))

    def rule(value: Column, good: float, bad: float) -> Column:
        """Good up to one bound, bad from the other on, no vote in between."""
        return F.when(value <= good, 1).when(value >= bad, 0)

    length = m["word_chars"] / n
    return {
        "symbols": rule(m["n_symbols"] / n, 0.05, 0.25),
        "capitals": rule(m["n_caps"] / n, 0.05, 0.3),
        "repeated_words": rule(m["n_repeat_words"] / n, 0.1, 0.3),
        "repeated_lines": F.when(m["n_dup_lines"] >= F.greatest(F.lit(3), n / 50), 0),
        "word_length": F.when(length.between(3, 8), 1).when((length < 2) | (length > 12), 0),
        "punctuation": F.when(m["n_stops"] / n > 0.04, 1).when(m["n_stops"] / n < 0.01, 0),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and how often each rule says what about good and about bad ones
    (shares of the votes 0 and 1 and of abstentions)."""

    good_share: float
    on_good: dict[str, tuple[float, ...]]
    on_bad: dict[str, tuple[float, ...]]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability of good quality."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, vote in votes.items():
            zero, one, none = (math.log(g / b) for g, b in zip(self.on_good[name], self.on_bad[name], strict=True))
            odds += F.when(vote == 0, zero).when(vote == 1, one).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def fit_rules(ballots: DataFrame, names: list[str], good_share: float = 0.8, rounds: int = 60, tolerance: float = 0.001) -> RuleModel:
    """Estimate how far each rule can be trusted from a table with one vote column per rule.

    Repeats expectation (posterior of every vote pattern) and maximisation (new shares) until no
    figure moves by more than ``tolerance``. It starts from rules that seldom fire on good documents
    and find three bad ones in ten; that first guess keeps the weight of ``VIRTUAL`` documents.

    Defects come together: a text full of symbols also has odd word lengths, so one rule votes "bad"
    where another at least abstains. Such agreement makes a rule count. One that fires regardless of
    all others gets the same shares on both sides, and its votes no longer move the posterior.
    """
    patterns = store_table(ballots.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows")).coalesce(1))
    columns = {n: F.col(n) for n in names}
    model = RuleModel(good_share, dict.fromkeys(names, FIRST_ON_GOOD), dict.fromkeys(names, FIRST_ON_BAD))
    for _ in range(rounds):
        p, weighed = F.col("_good"), patterns.withColumn("_good", model.probability(columns))
        sides = {"good": p * F.col("_rows"), "bad": (1 - p) * F.col("_rows")}
        sums = [F.coalesce(F.sum(weight), F.lit(0.0)).alias(side) for side, weight in sides.items()]
        for n, vote in columns.items():
            for k, said in enumerate((vote == 0, vote == 1)):
                sums += [F.coalesce(F.sum(F.when(said, weight)), F.lit(0.0)).alias(f"{n}_{side}_{k}") for side, weight in sides.items()]
        s = weighed.agg(*sums).first()

        def shares(side: str, first: tuple[float, ...], s: Row = s) -> dict[str, tuple[float, ...]]:
            cast = {n: [s[f"{n}_{side}_0"], s[f"{n}_{side}_1"]] for n in names}
            said = {n: [*both, max(0.0, s[side] - sum(both))] for n, both in cast.items()}
            return {n: tuple((x + VIRTUAL * f) / (s[side] + VIRTUAL) for x, f in zip(said[n], first, strict=True)) for n in names}

        fitted = RuleModel((s["good"] + 4) / (s["good"] + s["bad"] + 5), shares("good", FIRST_ON_GOOD), shares("bad", FIRST_ON_BAD))
        old, new = ([m.good_share, *(x for said in (m.on_good, m.on_bad) for n in names for x in said[n])] for m in (model, fitted))
        model = fitted
        if max(abs(a - b) for a, b in zip(old, new, strict=True)) < tolerance:
            break
    return model


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, the counts, ``base_failed``, ``probability`` and ``kept``.

    ``kept`` is false where the base checks fail, and otherwise true from a posterior of one half.
    """
    measured = measure(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")))
    measured = store_table(measured.select("id", "measures.*"))
    m = F.struct(*measured.columns)
    ballots = votes(m)
    failed = base_failed(m)
    model = fit_rules(measured.filter(~failed).select(*(v.alias(n) for n, v in ballots.items())), list(ballots))
    good = model.probability(ballots)
    return measured.withColumns({"base_failed": failed, "probability": good, "kept": ~failed & (good >= 0.5)}).withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns.

    Documents are measured once to fit the rules and once more to filter, which costs less than
    storing or shuffling the texts and needs no unique id.
    """
    measured = measure(docs, text)
    m = F.col(measured.columns[-1])
    ballots = votes(m)
    judged = measured.filter(~base_failed(m))
    model = fit_rules(judged.select(*(v.alias(n) for n, v in ballots.items())), list(ballots))
    return judged.filter(model.probability(ballots) >= 0.5).select(*docs.columns)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict for every document of the corpus."""
    found = judge(load(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "probability")
