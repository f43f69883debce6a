"""Finding benchmark passages in a corpus with a positional inverted index.

The index stores, for every word of the corpus that some benchmark item uses,
its document and position. A passage of an item occurs in a document where the
postings of its words line up: position in the document less position in the
item is the same for all of them. Those lists are intersected from the rarest
words on, so that common words are looked up only where rare ones already met.

Near passages, with a few words put in, left out or swapped, are found in the
same index: there the differences need only lie close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.joins import broadcast_lookup
from plover.session import materialize

WINDOW_WORDS = 13
# Words per window, rarest first, that must line up before the others are read.
LEAD_WORDS = 2
# A near passage may lack one word in so many, and its words may be shifted
# against each other by so many places.
NEAR_LACKS_ONE_IN = 4
NEAR_SHIFT = 4
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of digits, Latin letters and non-ASCII characters.

    Null and wordless texts give an empty array.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _NOT_WORD), "")


def item_words(items: DataFrame, item_id: str, text_col: str) -> DataFrame:
    """``(item, length, at, word)`` for every word of every item.

    Items are numbered by a hash of id and text, so repeated rows merge while
    items that share an id but not a text stay apart; null ids are kept.
    """
    return (items.select(F.col(item_id).alias("item_id"), words(F.col(text_col)).alias("w"),
                         F.xxhash64(F.col(item_id).cast("string"), F.col(text_col)).alias("item"))
            .dropDuplicates(["item"])
            .select("item", "item_id", F.size("w").alias("length"), F.posexplode("w").alias("at", "word")))


def number_rows(docs: DataFrame, doc_id: str, text_col: str) -> DataFrame:
    """``(row, doc_id, words)``: rows get numbers, so repeated or null ids do no harm."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words(F.col(text_col)).alias("words"))


def build_index(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings ``(row, at, word)`` of ``vocabulary`` in numbered texts.

    Each document has one more posting past its last word, with a null word:
    its position is the number of words, and it carries the document's id.
    """
    lexicon = vocabulary.select("word").distinct().withColumn("known", F.lit(True))
    every = texts.select("row", "doc_id", F.posexplode(F.array_append("words", F.lit(None).cast("string"))).alias("at", "word"))
    postings = (broadcast_lookup(every, lexicon, "word", "left").where("known or word is null")
                .select("row", "at", "word", F.when(F.col("word").isNull(), F.col("doc_id")).alias("doc_id")))
    return materialize(postings, "decontamination-postings")


def lead_words(items: DataFrame, postings: DataFrame, window: int, near: bool = False) -> DataFrame:
    """The item words that are among the rarest of some window.

    Of every ``window`` consecutive words the ``LEAD_WORDS`` with the fewest
    postings are taken. An item with a word that the corpus lacks keeps it: no
    posting will match there. For ``near`` passages as many more are taken as
    may be missing, so that ``LEAD_WORDS`` of them are always there.
    """
    counts = postings.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = items.join(counts, "word", "left").fillna(0, ["n"])
    size = F.least(F.lit(window), F.col("length"))
    windows = (counted.select("item", "length", "at", "word", "n", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("at") - size + 1), F.least(F.col("at"), F.col("length") - size))).alias("start")))
    rarest = Window.partitionBy("item", "start").orderBy("n", "at")
    taken = LEAD_WORDS + (_may_lack(size) if near else 0)
    return (windows.withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= taken)
            .groupBy("item", "length", "at", "word").agg(F.min("rank").alias("rank")))


def _may_lack(size: Column) -> Column:
    return F.floor(size / NEAR_LACKS_ONE_IN).cast("int")


def passage_hits(postings: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All exact occurrences of benchmark passages in the index.

    There is a row ``(row, at, item, item_id)`` for every document word that lies in
    an occurrence of ``window`` consecutive words of an item (of the whole
    item, if it is shorter).
    """
    lead = lead_words(items, postings, window)
    needed = F.least(F.lit(LEAD_WORDS), F.lit(window), F.first("length"))
    placed = (broadcast_lookup(postings.where("word is not null").withColumnRenamed("at", "doc_at").drop("doc_id"),
                               materialize(lead, "decontamination-lead"), "word")
              .groupBy("row", "item", (F.col("doc_at") - F.col("at")).alias("shift"))
              .agg((F.count(F.lit(1)) >= needed).alias("enough")).where("enough").drop("enough"))
    placed = materialize(placed, "decontamination-placed")

    near = broadcast_lookup(postings.where("word is not null").drop("doc_id"),
                            placed.select("row").distinct(), "row", "left_semi")
    aligned = (broadcast_lookup(placed, items, "item")
               .select("row", "item", "item_id", "shift", "length", F.col("at").alias("item_at"), "word",
                       (F.col("shift") + F.col("at")).alias("at"))
               .join(near, ["row", "at", "word"]))
    # Consecutive item words have a constant difference to their row number.
    place = Window.partitionBy("row", "item", "shift")
    runs = aligned.withColumn("run", F.col("item_at") - F.row_number().over(place.orderBy("item_at")))
    run = Window.partitionBy("row", "item", "shift", "run")
    return (runs.withColumn("run_words", F.count(F.lit(1)).over(run))
            .where(F.col("run_words") >= F.least(F.lit(window), F.col("length")))
            .select("row", "at", "item", "item_id"))


def near_passages(texts: DataFrame, postings: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(row, item, item_id, size)`` of documents and the items of which they hold a near passage.

    A passage has ``window`` consecutive words of an item (all, if it is
    shorter). It is near when the document has its words, but for one in
    ``NEAR_LACKS_ONE_IN``, at places whose differences to those in the item lie
    within ``NEAR_SHIFT`` of each other. Exact occurrences are near, too.

    Each passage has one of the window's rarest words, if one more of these is
    tried than may be missing. So the search starts from the few places of such
    words, and there compares the item with the words around. These come from the
    document's own row, and nothing is shuffled.
    """
    size = F.least(F.lit(window), F.col("length"))
    leads = lead_words(items, postings, window, near=True)
    others = leads.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("leads"))
    whole = items.groupBy("item").agg(F.first("item_id").alias("item_id"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("all"))
    reach = F.col("size") - 1

    def within_reach(words: str) -> Column:
        return F.filter(words, lambda w: F.abs(w["at"] - F.col("at")) <= reach)

    leads = materialize(
        leads.withColumn("size", size).where(F.col("rank") <= 1 + _may_lack(F.col("size"))).join(others, "item").join(whole, "item")
        .select("item", "item_id", "at", "word", "size",
                F.transform(F.filter(within_reach("leads"), lambda w: w["at"] != F.col("at")), lambda w: w["word"]).alias("others"),
                within_reach("all").alias("passage"))
        .withColumn("words_of_passage", F.array_distinct(F.transform("passage", lambda w: w["word"])))
        .withColumn("least_distinct", F.array_min(F.transform(
            F.sequence(F.lit(1), F.size("passage") - F.col("size") + 1),
            lambda i: F.size(F.array_distinct(F.transform(F.slice("passage", i, F.col("size")), lambda w: w["word"]))))) - _may_lack(F.col("size"))),
        "decontamination-near-lead")

    # The document's words from ``begin`` on, as far as a passage around the lead word can go.
    begin = F.greatest(F.lit(0), F.col("doc_at") - F.col("size") - NEAR_SHIFT)
    around = F.slice("words", begin + 1, 2 * (F.col("size") + NEAR_SHIFT) + 1)
    # A passage of two words or more has a second one of the rarest, and enough
    # different words. An array of one or none, taken apart, hands on the words
    # around without the whole document.
    promising = F.when(
        ((F.col("size") == 1) | F.arrays_overlap("others", around))
        & (F.size(F.array_intersect("words_of_passage", around)) >= F.col("least_distinct")),
        F.array(F.struct(begin.alias("begin"), around.alias("words"))))
    places = (broadcast_lookup(texts.select("row", "words", F.posexplode("words").alias("doc_at", "word")), leads, "word")
              .select("row", "item", "item_id", "at", "size", "passage", "doc_at", F.explode(promising).alias("around")))
    least = F.col("size") - _may_lack(F.col("size"))

    def holds_passage(lowest: Column) -> Column:
        """Whether enough words are there, shifted by ``lowest`` to ``lowest + NEAR_SHIFT``."""
        def there(w: Column) -> Column:
            start = w["at"] + lowest - F.col("around.begin")
            stretch = F.slice("around.words", F.greatest(F.lit(0), start) + 1, F.greatest(F.lit(0), F.least(F.lit(0), start) + NEAR_SHIFT + 1))
            return F.array_contains(stretch, w["word"])

        at = F.transform(F.filter("passage", there), lambda w: w["at"])
        # Enough words in one window: the first and the last of them are less than its size apart.
        return F.exists(F.zip_with(at, F.slice(at, least, F.size("passage")), lambda a, b: b - a), lambda d: d < F.col("size"))

    shift = F.col("doc_at") - F.col("at")
    return places.where(F.exists(F.sequence(shift - NEAR_SHIFT, shift), holds_passage)).select("row", "item", "item_id", "size").distinct()


def _item() -> Column:
    """An item as results name it: by its id, or by its number where it has none."""
    return F.struct(F.col("item_id").cast("string").alias("id"), F.when(F.col("item_id").isNull(), F.col("item")).alias("item"))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                  one_word_in: int = 20, near: bool = False) -> DataFrame:
    """How much of every document repeats benchmark passages.

    Returns per input row ``(id, n_words, n_hit, items, contaminated)``:
    ``n_hit`` words lie in an occurrence of some window, ``items`` holds the
    ids of the items found, sorted as strings, and a document is contaminated
    when at least one in ``one_word_in`` of its words is hit. Every item without an
    id counts, as a null among the ids. Null and wordless texts
    have no words and are clean; a word that several items cover counts once.
    With ``near``, ``near_items`` lists the items found by ``near_passages`` in
    the same way, and ``near_contaminated`` tells whether one passage of each makes
    up the same share of the document. There only items of ``window`` words or more
    count, as a few words come near each other by chance. The other columns stay exact.
    """
    items = materialize(item_words(benchmark, item_id, item_text), "decontamination-items")
    texts = number_rows(docs, doc_id, text_col)
    if near:  # reads the words twice
        texts = materialize(texts, "decontamination-texts")
    postings = build_index(texts, items)
    lengths = postings.where("word is null").select("row", "doc_id", F.col("at").cast("bigint").alias("n_words"))
    hits = passage_hits(postings, items, window)
    # Two counts over one row per word and item; a document's items are few.
    per_word = hits.groupBy("row", "at").agg(F.collect_set(_item()).alias("items"))
    per_row = per_word.groupBy("row").agg(
        F.count(F.lit(1)).alias("n_hit"),
        F.transform(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))), lambda i: i["id"]).alias("items"))
    enough = F.col("n_hit") * one_word_in >= F.col("n_words")
    rows, none = lengths.join(per_row, "row", "left"), F.array().cast("array<string>")
    if near:
        rows = rows.join(near_passages(texts, postings, items, window).groupBy("row").agg(
            F.transform(F.array_sort(F.collect_set(_item())), lambda i: i["id"]).alias("near_items"),
            F.sum(F.when(F.col("size") == window, F.col("size"))).alias("near_words")), "row", "left")
    return rows.select(F.col("doc_id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                       F.coalesce("items", none).alias("items"),
                       F.coalesce((F.col("n_hit") > 0) & enough, F.lit(False)).alias("contaminated"),
                       *([F.coalesce("near_items", none).alias("near_items"),
                          F.coalesce(F.col("near_words") * one_word_in >= F.col("n_words"), F.lit(False)).alias("near_contaminated")]
                         if near else []))
