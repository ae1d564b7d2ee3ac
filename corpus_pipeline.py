"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication stages, and packing.

Each stage takes the SparkSession, the output of the previous stage, and the corpus directory. The filters are
fitted on the unfiltered labelled documents in that directory, because few negative examples survive filtering.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import jobs, packing, quality_classifier, quality_rules
from orderloom.llm.corpus import read_documents, read_labels
from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.substring_dedup import remove_duplicate_substrings
from orderloom.workspace import resolve_hadoop_path, materialize_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or unlike the trusted documents.

    Filtering depends only on each row's full text, so null ids, duplicates and extra columns pass through unchanged.
    """
    trusted_docs = jobs.get_trusted_documents(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return quality_rules.filter_by_quality(docs, trusted_docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    Filtering depends only on each row's full text, so null ids, duplicates and extra columns pass through unchanged.
    """
    forest = jobs.train_quality_classifier(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return quality_classifier.filter_by_score(docs, forest)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of duplicate texts, near-duplicates or duplicate rows.

    Null and blank texts are never treated as duplicates. Extra columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of 20 or more words, and drop documents that lose all their words.

    ``n_chars`` is updated for modified texts. Null and empty texts, duplicate rows and extra columns are preserved.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduped_df.filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its ids and its position in a sequence.

    Each row is one document regardless of id. Null or empty text yields only the EOS token. Extra columns are dropped.
    """
    return jobs.build_piece_report(
        packing.pack(docs, jobs.WORD_TOKENIZER, jobs.EOS_TOKEN_ID, jobs.SEQUENCE_LENGTH)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus produces an empty result.

    Each stage is checkpointed as Parquet in the shared directory, so losing an executor never recomputes
    an earlier stage. If ``work_dir`` is set, checkpoints are written there instead and later calls resume after
    the completed stages. Each attempt writes to a new directory, so nothing is overwritten. Use a new
    ``work_dir`` whenever the corpus changes.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if work_dir is None:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
        elif checkpoint_path := _find_completed_attempt(spark, f"{work_dir}/{name}"):
            docs = spark.read.parquet(checkpoint_path)
        else:
            docs = materialize_to_parquet(
                stage(spark, docs, sf_dir),
                name,
                f"{work_dir}/{name}/{uuid.uuid4().hex}",
            )
    return docs


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    fs, success_glob = resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return min(
        (
            status.getPath().getParent().toString()
            for status in fs.globStatus(success_glob)
        ),
        default=None,
    )
