"""Helpers for building small test corpora. All words, sentences and pages are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra sé ti vo wü zan".split()


def table(spark, schema: pa.Schema, rows, num_partitions=2):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(num_partitions)


def documents(spark, rows, num_partitions=2):
    return table(spark, DOCUMENTS_SCHEMA, rows, num_partitions)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def random_cjk_text(rng: random.Random, count: int) -> str:
    return "".join(chr(rng.randrange(0x4E00, 0x5600)) for _ in range(count))


def folded(text) -> list[str]:
    segmented = re.sub("([\u3041-\u30ff\u3400-\u9fff])", r" \1 ", text or "")
    return re.findall(r"[^\W_]+", segmented.lower().replace("ß", "ss"))


def shingled(text, size=5) -> list[tuple]:
    tokens = folded(text)
    return [tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))]


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def edited(rng: random.Random, items, num_edits: int, alphabet) -> list:
    """Return a copy of ``items`` with ``num_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randint(0, len(items))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return items
