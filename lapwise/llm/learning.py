"""What the classifiers share: a bounded sample of labelled texts, and a small optimizer."""

import pickle
from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from lapwise.llm.tables import stage
from lapwise.llm.text import text_or_empty
from lapwise.runtime import ScratchScope

_SAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "draw": pa.float64(),
        "label": pa.int64(),
        "weight": pa.float64(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class SampleLimits:
    """The most documents, and bytes of text, that a classifier is fitted on for each label."""

    docs: int = 3000
    text_bytes: int = 8 << 20


@dataclass(frozen=True)
class Sample:
    """Whole texts with labels 0 and 1; ``weights`` restore the labels' shares among all rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def fit_on_sample[Model](
    model: type[Model],
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    bound: SampleLimits,
) -> Model:
    """Call the dataclass's ``fit`` on the `labelled_sample`, in a task; only its fields return."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = pa.Table.from_batches(
            (b.cast(_SAMPLE_SCHEMA) for b in batches), _SAMPLE_SCHEMA
        ).sort_by("draw")
        texts, marks, weights = (drawn[name] for name in ("text", "label", "weight"))
        fitted = model.fit(
            Sample(texts.combine_chunks(), marks.to_numpy(), weights.to_numpy())
        )
        yield pa.record_batch({"fields": [pickle.dumps(astuple(fitted))]})

    sample = draw_labelled_sample(docs, labels, label, bound).coalesce(1)
    if found := sample.mapInArrow(fit, "fields binary").collect():
        return model(*pickle.loads(found[0].fields))
    return model.fit(Sample(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0)))


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, bound: SampleLimits
) -> DataFrame:
    """Draw documents by a hash of their id, as many of each ``label`` as fit the ``bound``.

    Null ids and null labels are skipped. Of conflicting labels the higher counts, and of several
    texts with one id the first by code point.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    marks = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    with ScratchScope():
        draw = expr("xxhash64(doc_id) / pow(2, 64) + 0.5")
        known = stage(sizes.join(marks, "doc_id").withColumn("draw", draw))
        everywhere = dict(known.groupBy("label").count().collect())
        rows = [
            row
            for each in everywhere.items()
            for row in _collect_bottom_k(known, *each, bound)
        ]
    chosen, room = [], [bound.text_bytes] * 2
    for row in sorted(rows, key=lambda row: row.draw):
        if row.size <= room[row.label]:
            room[row.label] -= row.size
            chosen.append(row.asDict())
    drawn = Counter(row["label"] for row in chosen)
    for row in chosen:
        share = everywhere[row["label"]] / sum(everywhere.values())
        row["weight"] = share * len(chosen) / drawn[row["label"]]
    picks = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(chosen, _SAMPLE_SCHEMA)
    ).drop("text")
    picked = texts.join(broadcast(picks), "doc_id").groupBy(picks.columns)
    return picked.agg(F.min("text").alias("text"))


def _collect_bottom_k(
    known: DataFrame, label: int, count: int, bound: SampleLimits
) -> list[Row]:
    """Draws are uniform, so all but a few times the wanted number can be ruled out in the scan."""
    likely = known.filter(
        f"label = {label} AND draw <= {(2 * bound.docs + 100) / count}d"
    )
    return likely.orderBy("draw").limit(bound.docs).collect()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    steps: int = 100,
) -> np.ndarray:
    """Minimize a strictly convex function that returns its value and gradient, by L-BFGS."""
    point = np.zeros(size)
    value, gradient = objective(point)
    history = deque(maxlen=10)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        slope = direction @ gradient
        if -slope <= 1e-7 * max(1.0, abs(value)):
            break
        length = 1.0
        while (trial := objective(point + length * direction))[
            0
        ] > value + 1e-4 * length * slope:
            length /= 2
        history.append((length * direction, trial[1] - gradient))
        point, (value, gradient) = point + length * direction, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, shares = gradient.copy(), []
    for move, change in reversed(history):
        shares.append(move @ result / (move @ change))
        result -= shares[-1] * change
    move, change = history[-1]
    result *= move @ change / (change @ change)
    for move, change in history:
        result += move * (shares.pop() - change @ result / (move @ change))
    return result
