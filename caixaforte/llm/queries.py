"""The corpus operators applied to whole tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixaforte.llm import (byte_bpe, centroid_clusters, fragment_join, line_spread, multiset_hash, near_dedup, passage_dedup,
                            quality_cascade, source_divergence, source_mix, surrogates, toxicity)
from caixaforte.llm.texts import word_count
from caixaforte.session import materialize


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out measurements."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """One row per passage that repeats an earlier one: where it lies in its
    document, in code points, and the document that has it first."""
    found = passage_dedup.repeated_passages(documents(spark, root))
    return found.select(F.col("row.doc_id").alias("doc_id"), F.explode("removed").alias("r")).select("doc_id", "r.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word sequences overlap by 85 percent or more."""
    return near_dedup.near_duplicates(documents(spark, root), words=3, threshold=85)


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and how far they move when the second
    half of a text is replaced by the beginning of the next document's."""
    vector = multiset_hash.fingerprint
    found = materialize(edited_texts(documents(spark, root)).select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        vector(F.col("text")).alias("own"), vector(F.col("edited")).alias("changed")))
    after = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return found.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", multiset_hash.as_text(F.col("own")).alias("fingerprint"),
        multiset_hash.as_text(F.col("changed")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        multiset_hash.likeness(F.col("own"), F.col("next")).alias("near_next"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, text, edited): the second half of each text replaced
    by as many characters from the beginning of the next document's."""
    # both joins take the same columns of the documents and deal them out alike, so Spark moves the texts once
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    beginnings = texts.join(following(sizes), "doc_id").select(
        F.col("previous_id").alias("doc_id"), F.col("doc_id").alias("next_id"),
        F.substring("text", F.lit(1), F.floor(F.col("previous_chars") / 2).cast("int")).alias("beginning"))
    half = F.length("text") - F.floor(F.length("text") / 2).cast("int")
    return texts.join(beginnings, "doc_id").select(
        "doc_id", "next_id", "text", F.concat(F.substring("text", F.lit(1), half), "beginning").alias("edited"))


def following(sizes: DataFrame) -> DataFrame:
    """(doc_id, previous_id, previous_chars) of (doc_id, n_chars): the
    document before each in ascending order; before the first, the last.

    The sorted rows are numbered within their partitions. Only the
    partitions' first and last numbers are compared across partitions."""
    rows = materialize(sizes.orderBy("doc_id").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    ends = rows.groupBy(part.alias("part")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    ends = ends.select("last", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy(F.lit(0)))).alias("then"))
    before = rows.join(ends, F.col("at") == F.col("last"), "left").select(
        F.col("doc_id").alias("previous_id"), F.col("n_chars").alias("previous_chars"), F.coalesce("then", F.col("at") + 1).alias("at"))
    return rows.select("doc_id", "at").join(before, "at").drop("at")


def source_mix_words(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each: 150 percent of their words, weights 5, 2 and 1, at most two epochs."""
    docs = documents(spark, root).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = source_mix.mix(docs, F.col("words"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The counts that quality rules build on, and whether a document passes all rules."""
    judged = quality_cascade.judge(documents(spark, root), measures=True)
    failed = quality_cascade.base_failed()
    return judged.select("row.doc_id", *quality_cascade.MEASURES, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    cleaned = line_spread.drop_boilerplate(documents(spark, root))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.token_digests(documents(spark, root))


def pseudonymous_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return surrogates.replace_entities(documents(spark, root)).select("row.doc_id", "text", "n_replaced")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones of three quarters of all.

    The training texts are drawn by their ids alone, so that only theirs are moved."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    chosen = labels.where("toxic in (0, 1)").where(fold(F.col("doc_id"), 4) != 2).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_TRAINING)
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    scored = toxicity.score(docs, toxicity.fit(training, F.col("toxic")))
    return scored.select("row.doc_id", (fold(F.col("row.doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def joined_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined by links of 90 percent common three-word sequences."""
    return fragment_join.join_documents(documents(spark, root), words=3, threshold=90)


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each apart."""
    return source_divergence.divergence(documents(spark, root))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 40 clusters, after five rounds."""
    return centroid_clusters.cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
