"""Run each corpus operator on a folder of tables and return one summary row per input row.

Reports contain sizes and digests instead of texts and token ids, so that two runs can be compared
cheaply. Call the operators directly to get the texts, spans and files.
"""

import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    count_distinct,
    crc32,
    flatten,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from loanrisk.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    passage_dedup,
    pii,
    pii_training,
    quality,
    suffix_dedup,
    token_files,
    warc_reader,
    warc_writer,
)
from loanrisk.llm.batches import Batches, Columns, flatten_list_array, map_batches
from loanrisk.llm.pii_patterns import PII_TYPES
from loanrisk.llm.tables import materialize
from loanrisk.llm.tokenizer import BytePairTokenizer
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.scratch import resolve_output_dir


def read_table(spark: SparkSession, folder: DirectoryPath, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` table from a corpus folder."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_corpus_quality_model(
    spark: SparkSession, folder: DirectoryPath
) -> quality.QualityModel:
    """Train a quality classifier on the folder's labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return quality.train_quality_model(read_table(spark, folder, "documents"), labels)


def repeated_passages(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    """Report how many words of each document are in near-duplicates of earlier passages."""
    cleaned = passage_dedup.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        n_removed.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        "source_ids",
        sha2("text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    """Train a quality model, then report each document's score and whether it passes the filter."""
    documents = read_table(spark, folder, "documents")
    return quality.with_quality_score(
        documents, train_corpus_quality_model(spark, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def jaccard_groups(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    config = jaccard_join.JaccardConfig(shingle_words=3, min_percent=90)
    return jaccard_join.near_duplicate_groups(
        read_table(spark, folder, "documents"), config
    )


def export_token_files(
    spark: SparkSession,
    folder: DirectoryPath,
    output_dir: DirectoryPath | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, and report each document's offset, token count and checksum."""
    output_path = resolve_output_dir(spark, output_dir, "token-files")
    tokenizer = BytePairTokenizer.from_file(tokenizer_file)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_path, tokenizer
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        token_files.read_token_files(spark, output_path), _with_checksums, schema
    )


def bpe_round_trip(
    spark: SparkSession, folder: DirectoryPath, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer.from_file(tokenizer_file)
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, folder: DirectoryPath, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarise each page's capture."""
    output_path = resolve_output_dir(spark, output_dir, "archives")
    warc_writer.write_warc(read_table(spark, folder, "pages"), output_path)
    records = warc_reader.scan_warc_records(spark, output_path)
    fields = flatten(col("metadata.fields"))
    page_id = F.filter(
        fields, lambda field: field["name"] == warc_writer.PAGE_ID_FIELD
    )[0].value
    captures = warc_reader.assemble_captures(records).select(
        page_id.cast("long").alias("page_id"),
        length("response.payload").cast("long").alias("payload_bytes"),
        sha1("response.payload").alias("payload_digest"),
        "response.record_type",
        "response.record_id",
        col("response.refers_to").alias("original"),
    )
    captures = materialize(captures, "captures")
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr("record_id AS original", "page_id AS refers_to")
    revisits = captures.filter("record_type = 'revisit'").join(
        originals, "original", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "record_id", "original"
    )


def benchmark_contamination(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    """Report whether each document overlaps with benchmark items, and by how much."""
    documents = read_table(spark, folder, "documents")
    overlaps = decontamination.find_benchmark_overlaps(
        documents, read_table(spark, folder, "benchmark")
    )
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        F.max(col("end") - col("start")).cast("long").alias("longest_overlap"),
    )
    report = (
        documents.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .fillna(0, overlap_stats.columns[1:])
    )
    return report.withColumn("contaminated", col("n_items") > 0)


def exact_repeats(
    spark: SparkSession, folder: DirectoryPath, min_bytes: int = 50
) -> DataFrame:
    """Report how many bytes of each document exactly duplicate text from one with a smaller id."""
    documents = read_table(spark, folder, "documents")
    return suffix_dedup.remove_repeated_strings(documents, min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    """Report each document's pattern match counts by PII type, and all pattern and tagger spans."""
    documents = read_table(spark, folder, "documents")
    tagger = pii_training.train_tagger(pii_training.generate_weak_labels(documents))
    pattern_spans = F.filter("spans", lambda span: ~span.learned)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.with_pii_spans(documents, tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and mark one per group to keep."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def _with_checksums(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        ids, offsets = flatten_list_array(batch["ids"])
        ids = ids.astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield {**dict(zip(batch.column_names, batch.columns)), "ids_crc32": checksums}
