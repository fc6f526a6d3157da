"""Turn raw documents into packed training sequences by filtering, deduplicating and packing them.

Each stage reads the previous stage's output, and its result is materialized before the next stage starts. The
classifiers are trained on the labelled documents in their own input.

Every stage processes texts without truncation and returns no rows for empty input. All stages except the last preserve
their input columns, including extra columns with any name.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bpe import Vocabulary
from tillhouse.llm.packing import packing_layout
from tillhouse.llm.quality import fit_quality, filter_by_quality
from tillhouse.llm.repeats import PASSAGE_BYTES, PASSAGE_WORDS, remove_repeats
from tillhouse.llm.shards import write_training_order
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tables import read_documents, read_labels
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.sources.scratch import materialize, scratch_made

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty, and duplicates get the same score."""
    return filter_by_quality(docs, fit_quality(docs, read_labels(spark, sf_dir)))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty, and duplicates get the same score."""
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null, empty and whitespace-only texts form a single group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_first: bool = False
) -> DataFrame:
    """Remove duplicate passages of more than 50 words or at least 400 bytes.

    Every occurrence is removed unless ``keep_first`` is set. Documents that become empty are dropped, while those that
    were already null or empty pass through unchanged.
    """
    return remove_repeats(
        docs, PASSAGE_BYTES, keep_first=keep_first, min_words=PASSAGE_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed sequences of 2,048 tokens.

    Null or empty text becomes one end-of-text token, duplicate rows are each packed, and extra columns are ignored.
    """
    return packing_layout(docs, Vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def _build_stages(keep_first: bool) -> list[Stage]:
    return [
        (
            partial(stage, keep_first=keep_first)
            if stage is cut_repeated_passages
            else stage
        )
        for _, stage in STAGES
    ]


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order, deleting each one's intermediate input and scratch files once it is materialized."""
    docs = read_documents(spark, sf_dir)
    input_dirs = []
    for stage in stages:
        with scratch_made() as scratch_dirs:
            docs = materialize(stage(spark, docs, sf_dir))
        for directory in (*input_dirs, *scratch_dirs[:-1]):
            directory.remove()
        input_dirs = scratch_dirs[-1:]
    return docs


def run(spark: SparkSession, sf_dir: str, keep_first: bool = False) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing layout.

    If ``keep_first`` is set, the first occurrence of each duplicate passage is kept.
    """
    return _run_stages(spark, sf_dir, _build_stages(keep_first))


def write_shards(
    spark: SparkSession, sf_dir: str, out_dir: str, key: str, keep_first: bool = True
) -> DataFrame:
    """Write the sequences packed by ``run`` to ``out_dir`` in the training order for ``key``, and return their slots.

    ``keep_first`` defaults to True here so that each duplicate passage is still seen once during training.
    """
    return write_training_order(
        _run_stages(spark, sf_dir, _build_stages(keep_first)[:-1]),
        Vocabulary(),
        out_dir,
        key,
    )
