"""Detect and redact credentials: known formats, plus any string that appears statistically random.

All logic runs as row-level SQL expressions, with no Python on the executors and no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from flowsift.llm.expressions import let, offsets, null_to_empty
from flowsift.llm.randomness_tests import (
    run_randomness_tests,
    apply_benjamini_hochberg,
    structure_p_value,
)


@dataclass(frozen=True)
class SecretFormat:
    """A detection rule: capture ``group`` of ``pattern`` is a secret if it has at least ``min_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


KNOWN_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}", 18),
    SecretFormat("hex", "[0-9a-f]{16,}", 16),
)
RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

# Unlike words and numbers, keys mix digits with letters or have at least two lowercase-to-uppercase transitions.
_MIXED_CHAR_CLASSES = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z].*[a-z][A-Z]"
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class ScanSettings:
    """Settings for random string detection.

    Strings of at least ``min_length`` key characters are tested; see ``structure_p_value`` for ``min_departure``.
    ``false_discovery_rate`` bounds the expected fraction of structured strings among a document's ``random`` spans.
    """

    min_length: int = 20
    min_departure: float = 1.0
    false_discovery_rate: float = 0.05


def scan_secrets(
    docs: DataFrame, settings: ScanSettings = ScanSettings(), text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column computed by ``secret_spans``, replacing any existing column of that name.

    Null and empty texts have no spans, and texts of any length are scanned in full. Rows are processed independently,
    so duplicate rows get identical spans and empty input produces empty output.
    """
    return docs.withColumn("secrets", secret_spans(col(text_col), settings))


def redact_secrets(
    docs: DataFrame, settings: ScanSettings = ScanSettings(), text_col: str = "text"
) -> DataFrame:
    """Replace each secret with ``PLACEHOLDER``, merging overlaps. Nulls and texts without secrets are unchanged."""
    original = col(text_col)
    redacted = let(
        secret_spans(original, settings),
        lambda spans: when(size(spans) > 0, _redact_spans(original, spans)).otherwise(
            original
        ),
    )
    return docs.withColumn(text_col, redacted)


def secret_spans(text: Column, settings: ScanSettings = ScanSettings()) -> Column:
    """Return secrets as structs of ``kind``, ``start``, ``end``, ``encoding``, ``p_value`` and ``match_start``.

    Positions are zero-based code point offsets, and ends are exclusive. Spans are sorted by start, then in
    ``KNOWN_FORMATS`` order, with ``random`` last. Spans of different kinds may overlap: a known-format key that also
    appears random is reported as both. Only ``random`` spans have an encoding and a p-value. ``start`` is the offset
    of the secret itself, and ``match_start`` is the offset of the full match (the keyword, for an assignment).
    """
    text = null_to_empty(text)
    null_result = lit(None).cast("struct<encoding: string, p_value: double>")

    def label_spans(spans: Column, rank: int, kind: str) -> Column:
        def to_sort_entry(span: Column) -> Column:
            result = span if kind == RANDOM_KIND else null_result
            fields = {
                "start": span.start,
                "end": span.end,
                "encoding": result.encoding,
                "p_value": result.p_value,
            }
            fields["match_start"] = (
                span.start if kind == RANDOM_KIND else span.match_start
            )
            finding = struct(
                lit(kind).alias("kind"),
                *(value.alias(name) for name, value in fields.items()),
            )
            return struct(
                span.start.alias("start"),
                lit(rank).alias("rank"),
                finding.alias("span"),
            )

        return transform(spans, to_sort_entry)

    known_spans = [
        label_spans(_find_matches(text, fmt), rank, fmt.kind)
        for rank, fmt in enumerate(KNOWN_FORMATS)
    ]
    random_spans = label_spans(
        _find_random_strings(text, settings), len(KNOWN_FORMATS), RANDOM_KIND
    )
    return sort_array(concat(*known_spans, random_spans))["span"]


def _find_matches(text: Column, fmt: SecretFormat) -> Column:
    """Return regex matches as structs of ``start``, ``end``, ``match_start`` and ``value``.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = regexp_extract(match, fmt.pattern, fmt.group) if fmt.group else match
        start = end - F.length(value)
        match_start = end - F.length(match)
        return struct(
            start.alias("start"),
            end.alias("end"),
            match_start.alias("match_start"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        num_matches = size(matches)
        gaps = when(
            num_matches > 0, F.slice(split(text, fmt.pattern), 1, num_matches)
        ).otherwise(matches)
        ends = offsets(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        return zip_with(matches, F.slice(ends, 2, num_matches), build_span)

    spans = let(regexp_extract_all(text, lit(fmt.pattern), 0), locate_matches)
    return F.filter(spans, lambda span: span.end - span.start >= fmt.min_length)


def _find_random_strings(text: Column, settings: ScanSettings) -> Column:
    """Find candidate keys that the tests cannot distinguish from random. Longer ones get more of the error budget."""

    def score_span(span: Column) -> Column:
        length = span.end - span.start
        return let(
            run_randomness_tests(span.value),
            lambda scores: struct(
                span.start.alias("start"),
                span.end.alias("end"),
                scores.encoding.alias("encoding"),
                structure_p_value(scores, length, settings.min_departure).alias(
                    "p_value"
                ),
                length.alias("weight"),
            ),
        )

    min_length = max(settings.min_length, 2)
    candidates = _find_matches(
        text, SecretFormat(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_length},}}", min_length)
    )
    tests = transform(
        F.filter(candidates, lambda span: span.value.rlike(_MIXED_CHAR_CLASSES)),
        score_span,
    )
    return let(
        tests,
        lambda results: apply_benjamini_hochberg(
            results, settings.false_discovery_rate
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact the spans by joining the text segments outside them with the placeholder.

    With starts and ends sorted independently, a gap runs from each end to the next start, if that start is greater.
    Segments are sliced from UTF-32 bytes, whose fixed width allows offset lookups without scanning the text.
    """
    starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(text).cast("long"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("begin"), (end - start).alias("size")),
    )
    valid_gaps = F.filter(
        gaps,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == size(spans)),
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32, (4 * gap.begin + 1).cast("int"), (4 * gap["size"]).cast("int")
        )
        return decode(concat(lit(_UTF32_MARK), gap_bytes), "UTF-32")

    segments = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(valid_gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(segments, PLACEHOLDER)
