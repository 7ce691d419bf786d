"""Apply and invert the fill-in-the-middle (FIM) training transform (Bavarian et al., 2022).

A text is split into a prefix, a middle and a suffix, and the middle is moved to the end, so that an
autoregressive model learns to infill. The split points depend only on the seed and the id, so task
retries produce the same output. Each batch is rearranged with a vectorised scatter of its bytes,
and no shuffle is needed.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    exists,
    least,
    length,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    when,
)

from fieldhouse.llm.batches import build_binary_array, flatten_to_bytes
from fieldhouse.llm.displacement import SegmentMoves, to_byte_offsets
from fieldhouse.llm.documents import text_or_empty

SEED = 1
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

# Output forms: untransformed, prefix-suffix-middle and suffix-prefix-middle.
PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class SentinelTokens:
    """The token that precedes each segment. Tokens must not overlap, or outputs would be ambiguous."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        has_substring = any(
            token in other for token, other in permutations(astuple(self), 2)
        )
        has_partial_overlap = any(
            other.startswith(token[i:])
            for token, other in product(astuple(self), repeat=2)
            for i in range(1, len(token))
        )
        if has_substring or has_partial_overlap:
            raise ValueError(f"The markers {astuple(self)} can overlap.")

    @property
    def encoded(self) -> list[bytes]:
        return [token.encode() for token in (self.prefix, self.middle, self.suffix)]


DEFAULT_SENTINELS = SentinelTokens()


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    infill_percent: int = INFILL_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    sentinels: SentinelTokens = DEFAULT_SENTINELS,
) -> DataFrame:
    """Split a sample of the texts at two random code points and move the middle to the end.

    Returns each row's ``doc_id``, its length ``n``, its ``form``, the ``prefix_chars`` and
    ``middle_chars`` (null for the plain form), and the ``output``. A text stays plain if it is
    empty, contains a sentinel, has a null id or is not sampled. Null text is treated as empty,
    invalid UTF-8 becomes replacement characters, and long texts are never truncated. Equal split
    points give an empty middle. Duplicate rows get the same result, other columns are ignored, and
    empty input gives empty output.
    """
    text, n = col("text"), col("n")
    first_hash, second_hash, infill_hash, form_hash = (
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    has_sentinel = exists(
        lit(list(astuple(sentinels))), lambda token: text.contains(token)
    )
    form = when(
        (n > 0) & ~has_sentinel & (infill_hash % 100 < infill_percent),
        when(form_hash % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(
            PREFIX_FIRST
        ),
    )
    split_points = (first_hash % (n + 1), second_hash % (n + 1))
    is_split = col("form") != PLAIN
    with_splits = (
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .withColumn("digest", sha2(concat(lit(f"{seed}:"), "doc_id"), 256))
        .withColumn("n", length(text).cast("long"))
        .withColumn("form", form.otherwise(PLAIN))
        .withColumn("prefix_chars", when(is_split, least(*split_points)))
        .withColumn(
            "middle_chars", when(is_split, F.abs(split_points[0] - split_points[1]))
        )
    )

    @arrow_udf("string")
    def infill_udf(
        texts: pa.Array, forms: pa.Array, prefix_chars: pa.Array, middle_chars: pa.Array
    ) -> pa.Array:
        return _apply_infill_transform(
            texts, forms, prefix_chars, middle_chars, sentinels
        )

    split_columns = ["form", "prefix_chars", "middle_chars"]
    return with_splits.select(
        "doc_id", "n", *split_columns, infill_udf(text, *split_columns).alias("output")
    )


def restore_original_text(
    output: Column, form: Column, sentinels: SentinelTokens = DEFAULT_SENTINELS
) -> Column:
    """Invert :func:`fill_in_middle`, recovering the original text from its output and form.

    Returns null if either is null, or if the form's sentinels are missing or out of order.
    """

    @arrow_udf("string")
    def restore_udf(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _invert_infill_transform(outputs, forms, sentinels)

    return restore_udf(output, form)


def _apply_infill_transform(
    texts: pa.Array,
    forms: pa.Array,
    prefix_chars: pa.Array,
    middle_chars: pa.Array,
    sentinels: SentinelTokens,
) -> pa.Array:
    """Reorder each text's segments and insert sentinels. A plain text is treated as all prefix."""
    source, _ = flatten_to_bytes(texts)
    n_chars = pc.utf8_length(texts).cast(pa.int64())
    leading_chars = np.column_stack(
        [pc.coalesce(prefix_chars, n_chars), middle_chars.fill_null(0)]
    )
    segment_chars = np.column_stack(
        [leading_chars, n_chars.to_numpy() - leading_chars.sum(axis=1)]
    )
    sizes = np.diff(
        to_byte_offsets(source, np.cumsum(segment_chars)), prepend=0
    ).reshape(-1, 3)
    is_split = ~_has_form(forms, PLAIN)
    moves, sentinel_offsets, lengths = _layout(
        sizes, is_split, _has_form(forms, SUFFIX_FIRST), sentinels
    )
    output = np.empty(lengths.sum(), np.uint8)
    moves.scatter(source, output)
    for token, offsets in zip(
        sentinels.encoded, sentinel_offsets[is_split].T, strict=True
    ):
        output[offsets[:, None] + np.arange(len(token))] = np.frombuffer(
            token, np.uint8
        )
    return build_binary_array(output, lengths).cast(pa.string())


def _invert_infill_transform(
    outputs: pa.Array, forms: pa.Array, sentinels: SentinelTokens
) -> pa.Array:
    filled_outputs = outputs.fill_null("")
    output, offsets = flatten_to_bytes(filled_outputs)
    lengths = np.diff(offsets)
    is_suffix_first = _has_form(forms, SUFFIX_FIRST)
    sentinel_starts = np.column_stack(
        [pc.find_substring(filled_outputs, token) for token in sentinels.encoded]
    )
    prefix_start, middle_start, suffix_start = sentinel_starts.T
    segment_ends = np.column_stack(
        [
            np.where(is_suffix_first, middle_start, suffix_start),
            lengths,
            np.where(is_suffix_first, prefix_start, middle_start),
        ]
    )
    sizes = segment_ends - sentinel_starts - list(map(len, sentinels.encoded))
    is_split = is_suffix_first | _has_form(forms, PREFIX_FIRST)
    is_split &= (sentinel_starts.min(axis=1) == 0) & (sizes.min(axis=1) >= 0)
    sizes[~is_split] = np.outer(lengths[~is_split], [1, 0, 0])
    moves, _, _ = _layout(sizes, is_split, is_suffix_first, sentinels)
    texts = build_binary_array(moves.gather(output), sizes.sum(axis=1)).cast(
        pa.string()
    )
    return pc.if_else(
        pc.and_(outputs.is_valid(), is_split | _has_form(forms, PLAIN)), texts, None
    )


def _layout(
    sizes: np.ndarray,
    is_split: np.ndarray,
    is_suffix_first: np.ndarray,
    sentinels: SentinelTokens,
) -> tuple[SegmentMoves, np.ndarray, np.ndarray]:
    """Compute segment moves, sentinel offsets and output lengths from the segments' byte sizes."""
    sentinel_sizes = np.outer(is_split, list(map(len, sentinels.encoded)))
    prefix_size, middle_size, suffix_size = (sizes + sentinel_sizes).T
    lengths = prefix_size + middle_size + suffix_size
    local_offsets = np.column_stack(
        [
            suffix_size * is_suffix_first,
            prefix_size + suffix_size,
            prefix_size * ~is_suffix_first,
        ]
    )
    sentinel_offsets = (np.cumsum(lengths) - lengths)[:, None] + local_offsets
    return (
        SegmentMoves(sizes.ravel(), (sentinel_offsets + sentinel_sizes).ravel()),
        sentinel_offsets,
        lengths,
    )


def _has_form(forms: pa.Array, form: str) -> np.ndarray:
    return np.asarray(pc.equal(forms, form).fill_null(False))
