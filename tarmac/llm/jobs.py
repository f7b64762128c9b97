"""Corpus jobs over one folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.infill import fill_in_middle, restore_text
from tarmac.llm.jaccard import near_duplicates
from tarmac.llm.language import identify_languages, learn_languages
from tarmac.llm.licences import find_licences, learn_licences
from tarmac.llm.linear import sample_per_class
from tarmac.llm.mixing import mix_sources, word_count
from tarmac.llm.phrases import contamination, find_passages, index_positions
from tarmac.llm.prefixes import ends_digest, prefix_tree
from tarmac.llm.quality import learn_quality, score_quality
from tarmac.llm.repetition import repetition_rules
from tarmac.llm.saving import saved
from tarmac.llm.sharding import shard_rows
from tarmac.llm.sitelines import drop_site_lines
from tarmac.llm.toxicity import learn_toxicity, predict_toxicity

#: Documents of each language that the language models are fitted on, at most (in expectation).
LANGUAGE_SAMPLE = 1000
#: Labelled documents that the toxicity chain is fitted on, for each of toxic and clean, at most (in expectation).
TOXICITY_SAMPLE = 4000
#: The stored labels only say toxic or not. Toxic documents with one of these words also teach the finer category.
TOXIC_TERMS = {
    "insult": ["clown", "idiot", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "pathetic", "scum", "trash", "worthless"],
}
#: Documents below this quality are rejected.
MIN_QUALITY = 0.5
#: Documents from this probability on count as toxic. Held-out clean documents stay well below it.
MIN_TOXICITY = 0.35


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of the id, is held out: the models learn only
    from the other documents that state a language. A document without id is never learned from.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = sample_per_class(docs.where(~held_out & F.col("text").isNotNull()), "lang", F.col("doc_id"), LANGUAGE_SAMPLE)
    found = identify_languages(docs, learn_languages(known))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "family")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    return repetition_rules(read(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes of every document."""
    docs = read(spark, folder, "documents")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sizes, "size").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def site_line_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    return drop_site_lines(read(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: sets of 4-word shingles that are 85% alike are linked."""
    return near_duplicates(read(spark, folder, "documents"), size=4, percent=85)


def is_contaminated() -> Column:
    """At least a twentieth of a document's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``contamination`` of documents by benchmark items, with ``contaminated``."""
    index = index_positions(docs, id_col)
    return contamination(index, find_passages(index, benchmark)).withColumn("contaminated", is_contaminated())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that is too much."""
    found = benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document and whether it is good enough to keep."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= MIN_QUALITY).alias("kept"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: a probability for each category, and whether it is toxic."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    # TOXICITY_SAMPLE bounds the sample, so it goes to the documents; their texts never move.
    sample = sample_per_class(labels.select("doc_id", "toxic"), "toxic", F.col("doc_id"), TOXICITY_SAMPLE)
    known = docs.join(F.broadcast(sample), "doc_id")
    says = {name: (F.col("toxic") == 1) & F.lower("text").rlike(rf"\b({'|'.join(terms)})\b") for name, terms in TOXIC_TERMS.items()}
    labelled = known.select("text", *(x.cast("int").alias(name) for name, x in says.items()), "toxic")
    found = predict_toxicity(docs, learn_toxicity(labelled, [*TOXIC_TERMS, "toxic"]))
    return found.select("doc_id", *TOXIC_TERMS, F.col("toxic").alias("toxicity"), (F.col("toxic") >= MIN_TOXICITY).alias("toxic"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of a document that states a licence, with the licence's family."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return find_licences(docs, learn_licences(docs))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for infilling, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document: shards hold nearly equal bytes, and equal texts share one."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    dealt = shard_rows(saved(docs, "document-sizes"), group_col="text_hash")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """Every common beginning of conversations (``conv_id`` and ``turns``), what it saves, and a digest of the ids that end there."""
    tree = prefix_tree(conversations)
    known = tree.nodes.join(ends_digest(tree.ends), ["conv_id", "depth"], "left")
    return known.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
