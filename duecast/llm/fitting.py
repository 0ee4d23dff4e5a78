"""Size-bounded sampling of labelled texts, and an L-BFGS optimizer for fitting small models to the samples."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.sources.scratch import checkpoint_df

# Maximum fraction of a sample's byte or line budget per text. The truncation limits never drop below one page.
MAX_TEXT_SHARE = 0.01
PAGE_CHARS, PAGE_LINES = 4000, 50
# Number of texts sampled from each label before the rest of the sample is filled.
TEXTS_PER_LABEL = 10


def sample_labelled_texts(
    docs: DataFrame,
    labels_df: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    key: str,
    text: str,
    max_lines: int | None = None,
) -> DataFrame:
    """Sample up to `max_rows` distinct labelled texts, totalling at most `max_bytes` and `max_lines`.

    Returns `digest`, `text` and `label`. Labels are first sampled round-robin so that rare ones are represented. The
    remaining texts are selected in hash order, so the sample is independent of partitioning. A text that would exceed
    `MAX_TEXT_SHARE` of a budget is truncated to that share. Raises an error if the input has several labels but the
    budgets fit fewer than two.

    Duplicate texts count once and take their highest label. Empty texts and null or negative labels are excluded.
    Only hashes are shuffled until the sample has been selected.
    """
    full_text = F.col(text).cast("string")
    max_lines = max_lines or max_bytes + max_rows
    char_cap = max(int(max_bytes * MAX_TEXT_SHARE), PAGE_CHARS)
    line_cap = max(int(max_lines * MAX_TEXT_SHARE), PAGE_LINES)
    texts_df = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(full_text).alias("digest"),
        full_text.alias("text"),
    )
    # Upper bounds on the size of each text after truncation. Only the selected texts are actually truncated.
    n_bytes = F.least(F.octet_length("text"), F.lit(4 * char_cap))
    n_lines = F.least(
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1,
        F.lit(line_cap),
    )
    valid_labels_df = labels_df.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    ).filter("label >= 0")
    candidates_df = checkpoint_df(
        texts_df.filter("text != ''")
        .select("key", "digest", n_bytes.alias("size"), n_lines.alias("lines"))
        .distinct()
        .join(valid_labels_df.groupBy("key").agg(F.max("label").alias("label")), "key")
        .groupBy("digest")
        .agg(*[F.max(name).alias(name) for name in ("label", "size", "lines")])
    )
    ranked_df = candidates_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("label").orderBy("digest"))
    )
    hash_sample_df = (
        candidates_df.orderBy("digest")
        .limit(max_rows)
        .withColumn("turn", F.lit(TEXTS_PER_LABEL + 1))
    )
    cumulative = Window.orderBy("turn", "digest")
    selected_df = checkpoint_df(
        hash_sample_df.union(ranked_df.filter(F.col("turn") <= TEXTS_PER_LABEL))
        .groupBy(*candidates_df.columns)
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", "digest")
        .limit(max_rows)
        .withColumn(
            "fits",
            (F.sum("size").over(cumulative) <= max_bytes)
            & (F.sum("lines").over(cumulative) <= max_lines),
        )
        .filter("fits")
        .select("digest", "label")
    )
    if _count_labels(selected_df) < 2 <= _count_labels(candidates_df):
        raise ValueError(
            f"The sample's budgets are too small to hold two values of {label}"
        )
    prefix = F.substring_index(F.substring("text", 1, char_cap), "\n", line_cap).alias(
        "text"
    )
    return checkpoint_df(
        texts_df.join(F.broadcast(selected_df), "digest")
        .select("digest", prefix, "label")
        .distinct()
    )


def _count_labels(df: DataFrame) -> int:
    return df.select("label").distinct().count()


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search. `objective` returns `(loss, gradient)`."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= 1e-7 * max(abs(loss), 1)
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
