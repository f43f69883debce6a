"""Text-corpus jobs: word occurrences, word counts and a text round trip.

The corpus table is ``text_lines (file_name, line_no, line)``. Words are the
non-empty pieces between runs of space, tab, CR and LF, taken exactly as
written (case, punctuation and accents count) unless a job folds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.words import fold_word, words
from plover.operators.aggregates import count_by_key
from plover.operators.joins import broadcast_lookup
from plover.operators.metrics import observe
from plover.operators.ranking import top_k_global
from plover.operators.transforms import flat_map
from plover.session import materialize, new_run_dir
from plover.sinks.files import write_text_lines
from plover.sources.tables import read_table


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return flat_map(lines.withColumn("_w", words(F.col("line"))), "_w", out="word",
                    position="pos", keep=["file_name", "line_no"])


def count_words(lines: DataFrame, folded: bool = False) -> DataFrame:
    """Occurrences per distinct word (partial counts are merged after the shuffle)."""
    w = lines.select(F.explode(words(F.col("line"))).alias("word"))
    if folded:
        w = w.select(fold_word(F.col("word")).alias("word")).where(F.col("word") != "")
    return count_by_key(w, ["word"], "n")


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence of the corpus with its position."""
    return word_occurrences(corpus(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Write the word-count table of the corpus and return it."""
    out = new_run_dir(spark, "word-count")
    count_words(corpus(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def folded_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts ignoring case and trailing full stops or commas."""
    return count_words(corpus(spark, root), folded=True)


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words (ties by word, code-point order)."""
    ranked = top_k_global(count_words(corpus(spark, root)), [F.desc("n"), F.asc("word")], k)
    return ranked.select("rnk", "word", "n")


def gather_words_with(occurrences: DataFrame, letter: str, out_dir: str) -> tuple[int, DataFrame]:
    """Store all word occurrences and, in the same pass, set apart those with ``letter``.

    Matching is case-sensitive. Returns the number of all occurrences and the
    side table of the matches, duplicates kept.
    """
    marked = occurrences.withColumn("matches", F.coalesce(F.col("word").contains(letter), F.lit(False)))
    counted, seen = observe(marked, "word-occurrences", n=F.count(F.lit(1)))
    counted.write.mode("errorifexists").partitionBy("matches").parquet(out_dir)
    stored = occurrences.sparkSession.read.schema(marked.schema).parquet(out_dir)
    return seen.get["n"], stored.where("matches").drop("matches")


def words_containing_h(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence containing a lower-case h, set apart while the occurrences are stored."""
    return gather_words_with(split_words(spark, root), "h", new_run_dir(spark, "words"))[1]


def copy_lines(lines: DataFrame, out_dir: str, min_partitions: int = 1) -> None:
    """Write lines as UTF-8 text files (one per non-empty partition) into a
    new folder; refuses an existing folder."""
    if lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    write_text_lines(lines, "line", out_dir)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back, splitting only at LF so a CR inside a line is kept."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def copy_text_lines(spark: SparkSession, root: str, min_partitions: int = 4) -> DataFrame:
    """Copy the corpus lines to a new plain-text folder and read them back."""
    out = new_run_dir(spark, "copy-lines")
    copy_lines(corpus(spark, root).select("line"), out, min_partitions)
    return read_lines(spark, out)


def word_weights(lines: DataFrame) -> DataFrame:
    """How typical each word is of each file: its count there times the log of files per file with it.

    Words are folded. Files without any word count as files. A very common word
    occurs in many files, so the words' file counts are joined in place when they
    are few enough to be broadcast.
    """
    counts = materialize(
        lines.select("file_name", F.explode(words(F.col("line"))).alias("word")).select("file_name", fold_word(F.col("word")).alias("word"))
        .where(F.col("word") != "").groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")), "words-per-file")
    all_files = lines.agg(F.count_distinct("file_name")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return (broadcast_lookup(counts, spread, "word")
            .select("file_name", "word", "n", "files", (F.col("n") * F.log(F.lit(all_files) / F.col("files"))).alias("weight")))


def word_weights_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The words of every corpus file, weighed by how typical they are of it."""
    return word_weights(corpus(spark, root))


def word_pairs(lines: DataFrame) -> DataFrame:
    """Every two folded words that follow each other in a line, their count and their lift.

    Lift is how many times more often the pair occurs than if its words were dealt by
    chance. Counts per word are added up from the counts per pair, not from the text.
    """
    folded = F.filter(F.transform(words(F.col("line")), fold_word), lambda word: word != "")
    follow = F.transform(F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0))),
                         lambda word, i: F.struct(word.alias("first_word"), F.get("w", i + 1).alias("second_word")))
    pairs = materialize(lines.select(folded.alias("w")).select(F.inline(follow))
                        .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    total = pairs.agg(F.sum("n")).first()[0]
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("b"))
    lift = F.col("n") * F.lit(total).cast("double") / (F.col("a").cast("double") * F.col("b"))
    return (broadcast_lookup(broadcast_lookup(pairs, firsts, "first_word"), seconds, "second_word")
            .select("first_word", "second_word", "n", lift.alias("lift")))


def phrases_in_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Set phrases: how much more often two words follow each other than by chance."""
    return word_pairs(corpus(spark, root))
