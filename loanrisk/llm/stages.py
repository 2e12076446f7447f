"""Pipeline stages that turn raw documents into token ids.

Each stage takes the Spark session, the previous stage's output and the corpus folder. All but the
last preserve the input columns, regardless of their names or null values. Only ``doc_id`` and
``text`` are read, text is never truncated, and empty input returns an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from loanrisk.llm import bpe, decontamination, jaccard_join, pii, pii_training, quality
from loanrisk.llm.plans import train_corpus_quality_model, read_table
from loanrisk.llm.tables import broadcast_if_small, deduplicate_by_key, materialize
from loanrisk.llm.tokenizer import BytePairTokenizer
from loanrisk.sources.filesystem import DirectoryPath


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the folder's labelled documents.

    The 0.3 threshold is inclusive. Null text is scored as empty. Rows are scored independently,
    including those with null or duplicate ids. If there are no labels, all rows are kept.
    """
    return quality.filter_by_quality_score(
        docs, train_corpus_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Duplicate ids resolve to the row with the lexicographically greatest text. Rows with a null id
    or no words are not grouped, and are kept.
    """
    groups = jaccard_join.near_duplicate_groups(docs)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    deduplicated = unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )
    return deduplicated.unionByName(
        docs.filter("doc_id IS NULL"), allowMissingColumns=True
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Drop rows that contain a passage from the folder's benchmark, even with word substitutions.

    Rows with null or empty text are kept. Rows are checked independently, including those with
    null or duplicate ids.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Replace PII with type placeholders, and recompute ``n_chars`` if the column exists.

    All rows are kept, including those with null or duplicate ids. Null or empty text is unchanged.
    """
    tagger = pii_training.train_tagger(pii_training.generate_weak_labels(docs))
    masked = pii.mask_pii(docs, tagger)
    if (length_type := dict(docs.dtypes).get("n_chars")) is None:
        return masked
    return masked.withColumn("n_chars", length("text").cast(length_type))


def encode_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: DirectoryPath
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, BPE ``ids``, the decoded ``text`` and ``n_tokens``.

    Rows with a null or duplicate ``doc_id`` are kept. Null or empty text produces no tokens and
    decodes to an empty string.
    """
    tokenizer = BytePairTokenizer.from_file()
    # Materialize the token ids so that each task runs one Python worker at a time instead of two.
    encoded = materialize(bpe.encode(docs, tokenizer), "token-ids")
    return bpe.decode(encoded, tokenizer).withColumn("n_tokens", size("ids"))
