"""Quality rules: counts of what junk text is full of, and distance from what a language looks like.

Each language's reference is the sum of the histograms of all its documents: of kinds of characters, and
of its most common words. A document is compared with its own language's reference by Jensen-Shannon
divergence and, if it is far from that, with all others, as its language may be named wrongly. Everything
here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

SYMBOLS = "#*$%&|<>"
#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that it for on with as was be by are this "
    "der die und das den von zu mit ist im für auf nicht ein eine des "
    "de la le et les des en un du une que est pour dans qui sur "
    "el los las y por con una para su al como más se no"
).split()
COMMON_WORDS = list(dict.fromkeys(COMMON_WORDS))
FEWEST_WORDS = 50
#: Common words that a document needs for its histogram of them to count.
FEWEST_COMMON = 30
#: Divergence in bits, from 0 to 1, beyond which a document is none of a language's.
MOST_CHARACTER_DIVERGENCE = 0.08
MOST_WORD_DIVERGENCE = 0.45
#: What a language's documents must hold together, without the one that holds most, to be a reference: about 2000 words.
REFERENCE_CHARACTERS = 10_000
REFERENCE_COMMON = 1000


def with_words(docs: DataFrame) -> DataFrame:
    """Add text ('' for NULL), words, and keys: a number for each three words in a row that orders them by content, then place."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("*", text.alias("whole")).withColumn("words", F.array_remove(F.split("whole", "[\\x20\\x09-\\x0D]+"), ""))
    # Places take as many low bits as they need; the rest is hash.
    rows = rows.withColumn("bits", F.length(F.bin(F.size("words"))))
    key = lambda i: F.call_function("shiftleft", F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")).bitwiseOR(i.cast("long"))
    places = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("keys", F.sort_array(F.transform(places, key)))


def repeated_words(keys: Column, bits: Column) -> Column:
    """How many words lie in three-word windows that occur again."""
    same = lambda x, y: F.coalesce(F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits), F.lit(False))
    again = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    places = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    step = lambda s, x: F.struct((x + 3).alias("end"), (s["total"] + F.least(F.lit(3).cast("long"), x + 3 - s["end"])).alias("total"))
    return F.aggregate(places, start, step, lambda s: s["total"])


def measured(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document."""
    rows = with_words(docs)
    lines = F.filter(F.split("whole", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    common = F.filter("words", lambda word: word.isin(COMMON_WORDS))
    rows = rows.withColumn("lines", lines).withColumn("common", common)
    symbols = sum((F.octet_length("whole") - F.octet_length(F.replace("whole", F.lit(s), F.lit(""))) for s in SYMBOLS), F.lit(0))
    only = lambda kept: F.length(F.regexp_replace("whole", f"[^{kept}]+", ""))
    return rows.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang") if "lang" in docs.columns else F.lit("").alias("lang"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("keys"), F.col("bits")).alias("n_repeat_words"),
        F.size("common").cast("long").alias("n_common"),
        only("A-Z").cast("long").alias("capitals"),
        only("0-9").cast("long").alias("numerals"),
        only(".,;:!?'\"()-").cast("long").alias("marks"),
        F.transform(
            F.array(*map(F.lit, COMMON_WORDS)), lambda w: (F.size("common") - F.size(F.array_remove("common", w))).cast("long")
        ).alias("common_words"),
    ).withColumn(
        "characters",
        F.array(
            F.col("word_chars") - F.col("n_symbols") - F.col("capitals") - F.col("numerals") - F.col("marks"),
            "n_symbols", "capitals", "numerals", "marks",
        ),
    ).drop("capitals", "numerals", "marks")


def divergence(histogram: Column, total: Column, reference: Column) -> Column:
    """Jensen-Shannon divergence in bits between a histogram of counts, with their total, and shares that sum to 1."""
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    def term(count: Column, share: Column) -> Column:
        own = count / total
        middle = (own + share) / 2
        return (part(own, middle) + part(share, middle)) / 2

    return F.aggregate(F.zip_with(histogram, reference, term), F.lit(0.0), lambda a, x: a + x)


def references(counts: DataFrame) -> DataFrame:
    """language, and shares of characters and common_words over all its documents; NULL where they hold too little."""

    def shares(name: str, size: int, total: str, least: int) -> Column:
        sums = F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size)))
        enough = F.sum(total) - F.max(total) >= least
        return F.when(enough, F.transform(sums, lambda x: x / F.sum(total)))

    return counts.groupBy(F.col("lang").alias("language")).agg(
        shares("characters", 5, "word_chars", REFERENCE_CHARACTERS).alias("usual_characters"),
        shares("common_words", len(COMMON_WORDS), "n_common", REFERENCE_COMMON).alias("usual_common_words"),
    ).where("usual_characters is not null or usual_common_words is not null")


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, counts, base_failed, the two divergences and kept of every document.

    A document fails the base rules with fewer than FEWEST_WORDS words or with more than half of them in
    repeated windows. Others are kept unless their kinds of characters, or their common words where they
    have enough of them, are far from those of every language. A divergence is NULL, and speaks against no
    document, where its language has too little text for a reference; documents without a language count as
    one language. NULL texts have no words. Repeated rows get equal results; other columns but lang are ignored.
    """
    counts = stored(measured(docs), "counts")
    known = stored(references(counts), "references")
    every = known.agg(*(F.collect_list(name).alias(f"all_{name}") for name in ("usual_characters", "usual_common_words")))
    rows = counts.join(known, F.col("lang").eqNullSafe(F.col("language")), "left").crossJoin(F.broadcast(every))
    own = lambda name, total: divergence(F.col(name), F.col(total), F.col(f"usual_{name}"))

    def nearest(name: str, total: str, own: str, most: float) -> Column:
        others = F.aggregate(
            f"all_usual_{name}", F.lit(1.0), lambda least, usual: F.least(least, divergence(F.col(name), F.col(total), usual))
        )
        return F.when(F.col(own) > most, others).otherwise(F.col(own))

    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumns({
        "own_characters": F.when(F.col("n_words") >= FEWEST_WORDS, own("characters", "word_chars")),
        "own_common": F.when(F.col("n_common") >= FEWEST_COMMON, own("common_words", "n_common")),
    })
    judged = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        nearest("characters", "word_chars", "own_characters", MOST_CHARACTER_DIVERGENCE).alias("character_divergence"),
        nearest("common_words", "n_common", "own_common", MOST_WORD_DIVERGENCE).alias("word_divergence"),
    )
    far = (F.coalesce("character_divergence", F.lit(0.0)) > MOST_CHARACTER_DIVERGENCE) | (
        F.coalesce("word_divergence", F.lit(0.0)) > MOST_WORD_DIVERGENCE
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)
