"""From raw documents to training tokens: drop toxic, duplicate and contaminated texts, mask personal data, encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns the same columns as its input.

All stages process long texts without truncation, return empty output for empty input, and pass
other columns through unchanged, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import folders
from grantscope.llm.bpe import round_trip_documents
from grantscope.llm.decontamination import drop_contaminated
from grantscope.llm.frames import (
    wrap_rows_with_text,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from grantscope.llm.near_duplicates import drop_near_duplicates
from grantscope.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_codec,
    read_table,
    train_toxicity_model,
)
from grantscope.llm.sanitisation import sanitise
from grantscope.session import build_session
from grantscope.workspace import stage, staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours.

    Documents with no evidence, such as null or empty texts, are kept. Duplicate rows are all kept or all dropped.
    """
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = model.score(wrap_rows(docs, text=F.col("text")))
    return scored_df.where(
        (F.col("score") < TOXICITY_THRESHOLD) | (F.size("evidence") == 0)
    ).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Identical rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that could reveal them, updating ``n_chars`` for modified texts.

    No rows are dropped. Rows without identifiers, including null or empty texts, are unchanged.
    """
    masked_row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return (
        sanitise(wrap_rows_with_text(docs))
        .select(masked_row.alias("row"))
        .select("row.*")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding reproduces the original text).

    No rows are dropped, and null or empty texts have no tokens. Existing columns with these names are overwritten.
    """
    return unwrap_rows(
        round_trip_documents(
            wrap_rows(docs, text=text_or_empty()), load_default_codec()
        ),
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        round_trips=F.col("decoded") == F.col("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_benchmark_overlap),
    ("personal_data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with staging(spark) as materialise:
        for _, transform in cleaning_stages:
            docs = materialise(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Like :func:`run`, but write each result to ``<output>/<stage>`` and return row counts for the stages written.

    Each table is written to a temporary directory and renamed on completion, so an interrupted job
    resumes after the last completed stage. Use a new ``output`` if the input has changed.
    """
    paths = [f"{sf_dir}/documents.parquet", *(f"{output}/{name}" for name, _ in STAGES)]
    resume_index = max(
        (index for index, path in enumerate(paths) if folders.exists(spark, path)),
        default=0,
    )
    row_counts = {}
    for index, (name, transform) in enumerate(STAGES[resume_index:], resume_index):
        with folders.temporary_folder(spark, output) as temp_dir:
            row_counts[name] = stage(
                transform(spark, spark.read.parquet(paths[index]), sf_dir),
                f"{temp_dir}/{name}",
            ).count()
            folders.rename(spark, f"{temp_dir}/{name}", paths[index + 1])
    return row_counts


def main() -> None:
    """Run :func:`write_stages` from the command line and print the row count of each stage written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' tables; name it again to resume",
    )
    args = parser.parse_args()
    # Fail fast if the tokenizer is missing, rather than after four stages.
    load_default_codec()
    for name, row_count in write_stages(
        build_session("corpus-pipeline"), args.input, args.output
    ).items():
        print(f"{name}: {row_count} documents")


if __name__ == "__main__":
    main()
