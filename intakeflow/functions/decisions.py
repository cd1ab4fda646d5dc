"""Decision rules that turn model probabilities into classes and differentials.

All are array and map expressions evaluated per row inside codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_argmax(probabilities: Column, key_to_label: Mapping[str, str],
                    severity_asc: Sequence[str], tolerance: float = 1e-9) -> tuple[Column, Column]:
    """(predicted class, top probability) of a class->probability map.

    Classes within `tolerance` of the top probability go to the most severe one.
    A null map gives nulls.
    """
    label_to_key = {v: k for k, v in key_to_label.items()}
    p_max = F.array_max(F.map_values(probabilities))
    out = None
    for label in reversed(list(severity_asc)):
        p = F.try_element_at(probabilities, F.lit(label_to_key[label]))
        cond = F.coalesce(p >= p_max - F.lit(tolerance), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    predicted = F.when(probabilities.isNotNull(), out)
    return predicted, F.when(probabilities.isNotNull(), p_max)


def ranked_entries(scores: Column) -> Column:
    """Map entries as an array of (label, probability) sorted by probability desc, label asc."""
    keyed = F.transform(F.map_entries(scores),
                        lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("label"),
                                           e["value"].alias("probability")))
    return F.transform(F.array_sort(keyed),
                       lambda e: F.struct(e["label"].alias("label"),
                                          e["probability"].alias("probability")))


def differential_topk(scores: Column, ratio: float = 0.70, k: int = 3) -> Column:
    """The top label plus ranks 2..k whose score is at least `ratio` times the top score."""
    def near_top(ranked: Column) -> Column:
        top = F.get(ranked, 0)["probability"]
        return F.filter(ranked, lambda e, i: (i == 0) | ((i < k) & (e["probability"] >= top * ratio)))

    # As the argument of a lambda the entries are ranked once, not again for each of them.
    return F.get(F.transform(F.array(ranked_entries(scores)), near_top), 0)


def softmax(logits: Column) -> Column:
    """Softmax of an array of logits, stabilised by the maximum."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)
