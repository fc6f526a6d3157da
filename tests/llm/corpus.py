"""Small corpora for the tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "data",
    "row",
    "spans",
    "kept",
    "score",
    "count",
    "fingerprint",
    "ids",
    "part",
    "root",
    "a.b",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "né",
    "su",
    "ter",
    "vo",
    "rañ",
    "di",
    "pu",
    "the",
    "ing",
]


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and empty text, a null id, a duplicate id, a duplicate row and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, generate_text(903, 90)),
        (904, generate_text(904, 90)),
        (904, generate_text(905, 90)),
        (906, generate_text(906, 90)),
        (906, generate_text(906, 90)),
        (907, generate_text(907, 25_000)),
        (908, "日本語 😀 \x00 <|endoftext|> İSTANBUL"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def brute_force_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the smallest id in each index's connected component, with edges defined by ``has_edge(i, j)``."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old, new = labels[i], labels[j]
                labels = [new if label == old else label for label in labels]
    members = {
        label: [
            id_
            for id_, id_label in zip(ids, labels)
            if id_label == label and id_ is not None
        ]
        for label in set(labels)
    }
    return [min(members[label], default=None) for label in labels]
