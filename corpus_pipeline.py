"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all that the one before kept. All but the last return
documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.jobs import tokenizer_file
from feedsmith.llm.mixing import mix_sources
from feedsmith.llm.packing import pack_documents
from feedsmith.llm.quality import judge_quality
from feedsmith.llm.shingle_join import join_similar
from feedsmith.session import new_folder
from feedsmith.sources.files import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return _keep(docs, verdicts.filter("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Rows are told apart by id and text, so that rows which share an id are
    judged each by its text, and of equal rows one stays.
    """
    row = F.xxhash64("doc_id", F.col("text").isNull(), "text")
    keyed = docs.withColumn("_row", row)
    groups = join_similar(keyed, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    ids = keyed.select("_row", "doc_id").join(groups.distinct(), "_row")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number, in the order of the mix.

    The first copy stands where the mix first takes the document, further ones
    at even distances up to where it last does.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(F.sum("taken"), F.sum("size"), F.min("first_slot"), F.max("last_slot")).toDF("_id", "taken", "size", "_first", "_last")
    times = taken.select("_id", "_first", "_last", F.round(F.try_divide("taken", "size")).cast("int").alias("_times")).filter("_times > 0")
    repeated = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    step = F.coalesce(F.try_divide(F.col("_last") - F.col("_first"), F.col("_times") - 1), F.lit(0))
    return repeated.orderBy(F.col("_first") + (F.col("_copy") - 1) * step, "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents of these ids; rows that repeat an id stay or go together."""
    ids = ids.withColumnRenamed("doc_id", "_id")
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        folder = new_folder(spark, name.replace(" ", "_"))
        step(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
