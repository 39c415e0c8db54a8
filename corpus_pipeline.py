"""From raw documents to training sequences, in stages that each read what the one before has written.

Toxic documents go; of each group of near-duplicates one document stays; passages that an earlier document
holds too are cut out; personal data is masked; what is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from clickpulse.llm import neardup, packing, pii, toxicity, word_repeats
from clickpulse.llm.queries import table, tokenizer_file
from clickpulse.llm.storage import stored

#: Words in a row that two documents must share for the later one to lose them.
PASSAGE_WORDS = 30


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all else as one column, so that no name clashes with a column that an operator adds."""
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", F.struct(others.alias("others"), F.col("text").isNull().alias("no_text")).alias("row"))


def put_back(found: DataFrame, docs: DataFrame, text: str, changed: Column) -> DataFrame:
    """The columns of docs with a new text where `changed` holds; n_chars, where there is such a column, follows it."""

    def column(field: StructField) -> Column:
        if field.name == "text":
            return F.when(changed | ~F.col("row.no_text"), F.col(text)).cast(field.dataType)
        own = F.col("row.others").getField(field.name)
        return F.when(changed, F.length(text).cast(field.dataType)).otherwise(own) if field.name == "n_chars" else own

    return found.select(*(column(field).alias(field.name) for field in docs.schema))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the model learned from the table of labels doesn't find toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, table(spark, data_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and of its repeated rows one.

    Texts are judged one by one, so different texts of one doc_id, or of none, may stay side by side. So does
    each NULL or empty text that no row with its doc_id repeats.
    """
    hashed = set_aside(docs).withColumn("text_hash", F.xxhash64("text"))
    verdicts = neardup.near_duplicates(hashed, carried=["text_hash"]).where("kept")
    groups = verdicts.groupBy(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).agg((F.count("*") > 1).alias("repeated"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    kept = hashed.join(groups, same)
    kept = kept.where("not repeated").union(kept.where("repeated").dropDuplicates(["doc_id", "text"]))
    return put_back(kept, docs, "text", F.lit(False))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds; those of which nothing is left go, NULL and empty texts stay."""
    found = word_repeats.without_repeated_words(set_aside(docs), PASSAGE_WORDS)
    return put_back(found.where("n_removed = 0 or n_removed < n_words"), docs, "kept_text", F.col("n_removed") > 0)


def with_personal_data_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind; NULL and empty texts stay as they are."""
    found = pii.find_personal_data(set_aside(docs)).withColumn("found", F.size("spans") > 0)
    return put_back(pii.masked(found), docs, "text", F.col("found"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of the documents in sequences of 2048."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("personal_data", with_personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the pieces of the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
