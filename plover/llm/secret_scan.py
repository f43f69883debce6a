"""Finding secrets in texts, with built-in column expressions only.

Three patterns find credentials with a known form. Other secrets are found by
two character Markov models, one of random strings and one of ordinary
identifiers: a long token is a secret when the first explains it so much
better that the log-likelihood ratio passes a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import materialize

# name, pattern, group that is the secret itself, least length of that group
BASE_KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MASK = "[secret]"
# Documents whose secrets and words the Markov models learn from.
TRAINING_DOCUMENTS = 5_000
# What either model keeps of its prior, however many samples there are.
PRIOR_SHARE = 0.1
# Natural logarithm of how much likelier a secret must be as a random string.
THRESHOLD = 12.0

# Matches whose places are added up together.
_BLOCK = 128
_SPANS = "array<struct<start:int,end:int,value:string>>"


def with_matches(df: DataFrame, text: Column, pattern: str, group: int, out: str) -> DataFrame:
    """Add all matches of ``pattern`` with their places, leftmost first.

    ``value`` is the text of ``group``; start and end (exclusive) of the whole
    match count code points. Splitting the text at the matches gives the
    stretches between them, and adding up lengths gives the places.
    """
    found = F.size("_gaps") > 1

    def all_of(number: int) -> Column:
        return F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(number)))

    df = df.withColumn("_gaps", F.split(text, pattern)).withColumn("_whole", all_of(0))
    df = df.withColumn("_value", all_of(group) if group else F.col("_whole"))
    count = F.size("_whole")

    def in_block(first: Column) -> Column:
        return F.sequence(first, F.least(first + _BLOCK, count) - 1)

    def passed(i: Column) -> Column:
        return F.length(F.get("_whole", i)) + F.length(F.get("_gaps", i + 1))

    # Lists grow by copying, so places are added up for blocks first and then
    # within each block: long texts with many matches take time in proportion.
    blocks = F.sequence(F.lit(0), count - 1, F.lit(_BLOCK))
    lengths = F.transform(blocks, lambda first: F.aggregate(in_block(first), F.lit(0), lambda total, i: total + passed(i)))
    starts = F.aggregate(lengths, F.array(F.length(F.get("_gaps", F.lit(0)))),
                         lambda places, n: F.array_append(places, F.element_at(places, -1) + n))

    def step(so_far: Column, i: Column) -> Column:
        end = so_far["at"] + F.length(F.get("_whole", i))
        span = F.struct(so_far["at"].alias("start"), end.alias("end"), F.get("_value", i).alias("value"))
        return F.struct((so_far["at"] + passed(i)).alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    def spans(first: Column, at: Column) -> Column:
        return F.aggregate(in_block(first), F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans")), step, lambda x: x["spans"])

    df = df.withColumn("_blocks", F.when(found, F.arrays_zip(blocks.alias("first"), F.slice(starts, 1, F.size(blocks)).alias("at"))))
    places = F.flatten(F.transform("_blocks", lambda b: spans(b["first"], b["at"])))
    return df.withColumn(out, F.when(found, places).otherwise(F.array().cast(_SPANS))).drop("_gaps", "_whole", "_value", "_blocks")


def with_base_spans(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_assign``, ``_access`` and ``_hex``: the secrets of known form."""
    for name, pattern, group, least in BASE_KINDS:
        df = with_matches(df, text, pattern, group, f"_{name}")
        df = df.withColumn(f"_{name}", F.filter(f"_{name}", lambda s: F.length(s["value"]) >= least))
    return df


def _character_kind(character: str) -> str:
    return ("lower" if character.islower() else "upper" if character.isupper() else
            "digit" if character.isdigit() else character)


def _ordinary_step(a: str, b: str) -> float:
    """Prior share of ``b`` after ``a`` in names, paths, dates and rules.

    Half of their steps stay with one kind of character (each sign is its own
    kind), and the others go to all other kinds alike.
    """
    kinds = [_character_kind(c) for c in ALPHABET]
    own, other = _character_kind(a), _character_kind(b)
    return (0.5 if own == other else 0.5 / (len(set(kinds)) - 1)) / kinds.count(other)


def train_markov(samples: DataFrame, smoothing: float = 5.0) -> list[float]:
    """Log-likelihood ratios of all character pairs, from labelled samples.

    ``samples`` has string ``text`` and boolean ``is_random``; characters
    outside ``ALPHABET`` break a sample in two. The result lists, for each
    character and each next one, how much likelier the step is in random
    strings. Each class keeps ``PRIOR_SHARE`` of a prior, so that characters
    which its samples lack prove little: random strings of a uniform one,
    ordinary ones of ``_ordinary_step``.
    """
    pairs = (samples.select("is_random", F.explode(F.split("text", "[^A-Za-z0-9+/_=-]+")).alias("text"))
             .where(F.length("text") > 1)
             .select("is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1),
                                                        lambda i: F.substring("text", i, F.lit(2)))).alias("pair"))
             .groupBy("is_random", "pair").count())
    counts = {(r.is_random, r.pair): r["count"] for r in pairs.collect()}  # at most two for each pair of characters

    def steps(is_random: bool) -> list[list[float]]:
        table = []
        for a in ALPHABET:
            row = [counts.get((is_random, a + b), 0) for b in ALPHABET]
            weight = smoothing + PRIOR_SHARE * sum(row)
            prior = [1 / len(ALPHABET) if is_random else _ordinary_step(a, b) for b in ALPHABET]
            table.append([log((n + weight * q) / (sum(row) + weight)) for n, q in zip(row, prior)])
        return table

    return [r - o for random, other in zip(steps(True), steps(False)) for r, o in zip(random, other)]


def log_ratio(token: Column, ratios: Sequence[float]) -> Column:
    """How much likelier ``token`` is as a random string, as a logarithm."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")

    def place(i: Column) -> Column:
        return F.position(F.substring(token, i, F.lit(1)), F.lit(ALPHABET)) - 1

    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, place(i) * len(ALPHABET) + place(i + 1)))


def learn_from(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Train the models on documents that label themselves.

    Secrets of known form are the samples of random strings, all other tokens
    of the same documents, with their digits and signs, those of ordinary ones. Up to ``TRAINING_DOCUMENTS``
    documents are read, those with the smallest hashes of their ids.
    """
    drawn = docs.select(id_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col)).limit(TRAINING_DOCUMENTS)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(
        F.broadcast(materialize(drawn, "secret-sample").distinct()), id_col, "left_semi")
    marked = with_base_spans(rows, F.col("text")).select("text", F.array_sort(F.concat("_assign", "_access", "_hex")).alias("s"))
    found = marked.select(F.explode("s.value").alias("text"))
    others = marked.select(redact(F.col("text"), F.col("s"), " ").alias("text"))
    return train_markov(found.withColumn("is_random", F.lit(True))
                        .unionByName(others.withColumn("is_random", F.lit(False))))


def scan(docs: DataFrame, ratios: Sequence[float], text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as ``array<struct<start, end, kind>>``.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``, sorted by start
    and then in that order; places count code points, the end is exclusive.
    Random strings that overlap another kind are left to it. Null and empty
    texts have none. All rows and columns stay; one named ``out`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The document's own columns, whatever their names, are out of the way in one.
    kept = [F.col(c) for c in docs.columns if c != out]
    docs = docs.select(F.struct(*kept).alias("document"), F.col(text_col).alias("text"))
    df = with_matches(with_base_spans(docs, text), text, TOKEN, 0, "_tokens")
    base = F.concat("_assign", "_access", "_hex")
    new = F.filter("_tokens", lambda t: ~F.exists(base, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
                   & (log_ratio(t["value"], ratios) > THRESHOLD))
    kinds = [*(name for name, *_ in BASE_KINDS), RANDOM]

    def with_rank(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))

    ranked = F.concat(*[with_rank(spans, rank) for rank, spans in enumerate(
        [F.col("_assign"), F.col("_access"), F.col("_hex"), new])])
    names = F.array(*map(F.lit, kinds))
    return df.select("document.*", F.transform(F.array_sort(ranked), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind"))).alias(out))


def redact(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with every secret, or run of overlapping secrets, replaced by ``mask``."""
    def step(done: Column, s: Column) -> Column:
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.when(s["start"] >= done["at"], kept).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    cleaned = F.aggregate(secrets, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                          lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cleaned).otherwise(text)
