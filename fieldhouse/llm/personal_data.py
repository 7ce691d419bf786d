"""Find and mask personal data, with built-in functions alone and without a shuffle.

A regular expression proposes spans, a checksum or range test confirms them, and the words around
them raise or lower their score. The patterns are written so that they neither backtrack nor
recurse: their cost stays linear on a megabyte of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    exists,
    forall,
    get,
    ifnull,
    isnotnull,
    least,
    left,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from fieldhouse.llm.arrays import let, merge_spans, prefix_sums, complement_spans, total
from fieldhouse.llm.documents import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.25
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words which suggest that a number nearby is about a thing and not about a person.
_NEGATIVE_CONTEXT_PATTERN = (
    "order|invoice|serial|tracking|isbn|sku|version|build|release|section"
)


@dataclass(frozen=True)
class Recogniser:
    """One way to spot a kind of personal data.

    Only texts that hold one of the characters in ``markers`` are searched. A confirmed match
    starts from ``score``, and gains if a word matching ``cues`` stands near it. Where the
    pattern may run on into what follows, ``trim`` cuts a match back before it is confirmed.
    """

    kind: str
    markers: str
    pattern: str
    score: float
    cues: str
    confirms: Callable[[Column], Column] = isnotnull
    trim: Callable[[Column], Column] = lambda match: match


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the check digit of payment cards."""

    def weighted(digit: Column, at: Column) -> Column:
        value = digit.cast("int") * (1 + at % 2)
        return when(value > 9, value - 9).otherwise(value)

    return total(transform(split(reverse(digits), ""), weighted)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number, without spaces, has the right check digits."""

    def appended(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), appended) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_iban(match: Column) -> Column:
    return passes_mod_97(replace(match, lit(" ")))


def _trim_to_longest_iban(match: Column) -> Column:
    """A number in groups of four may be followed by words that look like more groups."""
    group_ends = when(match.contains(" "), lit([39, 34, 29, 24, 19]))
    shortened = transform(group_ends, lambda length: left(match, length))
    return ifnull(get(F.filter(array_prepend(shortened, match), _is_iban), 0), match)


_DIGITS = "0123456789"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# A space after which no other account number begins.
_IBAN_GROUP_SEPARATOR = " (?![A-Z]{2}[0-9]{2} [A-Z0-9]{4} [0-9]{4} [0-9]{3})"
_CARD_CONTEXT_PATTERN = (
    "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_PATTERN = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

RECOGNISERS = (
    Recogniser(
        kind="email",
        markers="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        cues="e-?mail|mail|contact|courriel|correo",
    ),
    Recogniser(
        kind="ip",
        markers=_DIGITS,
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.7,
        cues="ip|address|host|server|client",
        confirms=_is_ip,
    ),
    Recogniser(
        kind="card",
        markers=_DIGITS,
        pattern=r"[0-9](?:[ -]?[0-9])++",
        score=0.75,
        cues=_CARD_CONTEXT_PATTERN,
        confirms=_is_card,
    ),
    Recogniser(
        kind="phone",
        markers="+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        cues=_PHONE_CONTEXT_PATTERN,
        confirms=_is_phone,
    ),
    # The open-ended patterns above swallow a neighbouring number and then fail. These do not.
    Recogniser(
        kind="card",
        markers=_DIGITS,
        pattern=r"(?<![\w.])[0-9]{4}"
        r"(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?!\w)",
        score=0.6,
        cues=_CARD_CONTEXT_PATTERN,
        confirms=_is_card,
    ),
    Recogniser(
        kind="phone",
        markers="(",
        pattern=r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.6,
        cues=_PHONE_CONTEXT_PATTERN,
    ),
    Recogniser(
        kind="iban",
        markers=_DIGITS,
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}"
        rf"(?:{_IBAN_GROUP_SEPARATOR}[A-Z0-9]{{4}}){{0,5}}{_IBAN_GROUP_SEPARATOR}[A-Z0-9]{{1,4}})\b",
        score=0.8,
        cues="iban|account|bank|konto|compte|cuenta",
        confirms=_is_iban,
        trim=_trim_to_longest_iban,
    ),
    # These have no checksum, so they reach the usual threshold only beside a cue.
    Recogniser(
        kind="phone",
        markers=_DIGITS,
        pattern=r"(?<![\w+.-])[0-9]{3,5}[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        score=0.35,
        cues=_PHONE_CONTEXT_PATTERN,
    ),
    Recogniser(
        kind="ssn",
        markers="-",
        pattern=r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        score=0.4,
        cues="ssn|social security|taxpayer",
    ),
    Recogniser(
        kind="secret",
        markers="=:",
        pattern=r"""(?<=[=:] ?["']?)[A-Za-z0-9_+-][A-Za-z0-9_+/-]{23,}+""",
        score=0.45,
        cues="token|secret|password|passwd|key|apikey",
        confirms=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The spans of personal data in a text, in code points, with their ``kind`` and ``score``.

    They are sorted by start and then by ``recogniser``, its place in the list. Spans may overlap,
    but one that only restates the beginning of the span before it is left out.
    """

    def without_restatements(spans: Column) -> Column:
        def restates(one: Column, before: Column) -> Column:
            alike = (one["start"] == before["start"]) & (one["kind"] == before["kind"])
            return ifnull(alike & (one["end"] <= before["end"]), lit(False))

        return F.filter(spans, lambda one, at: ~restates(one, get(spans, at - 1)))

    def found(bound: Column) -> Column:
        scored = [
            _find_scored_spans(bound, *numbered) for numbered in enumerate(recognisers)
        ]
        accepted = F.filter(concat(*scored), lambda one: one["score"] >= min_score)
        return let(sort_array(accepted), without_restatements)

    return let(text, found)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Each row's ``doc_id`` and the :func:`personal_spans` of its text as ``spans``.

    Every row is judged on its own, repeated ones too. A null or empty text has no spans, other
    columns are ignored, and no rows give no rows.
    """
    spans = detect_pii_spans(text_or_empty(), recognisers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the personal data in each ``text`` by its kind, such as ``<EMAIL>``.

    Overlapping spans become one mask. All rows and other columns stay, and so does a null text.
    """
    text = col("text")
    masked = let(
        merge_spans(detect_pii_spans(text_or_empty(), recognisers, min_score)),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", masked)


def _find_scored_spans(text: Column, number: int, recogniser: Recogniser) -> Column:
    """Locate matches by summing the lengths of the matches and of the gaps between them."""

    def located(matches: Column, gaps: Column) -> Column:
        def scored(end: Column, at: Column) -> Column:
            score = _score(recogniser, get(gaps, at), get(gaps, at + 1))
            start = end - F.length(get(matches, at))
            match = recogniser.trim(get(matches, at))
            return struct(
                start.alias("start"),
                lit(number).alias("recogniser"),
                (start + F.length(match)).alias("end"),
                lit(recogniser.kind).alias("kind"),
                when(recogniser.confirms(match), score).alias("score"),
            )

        steps = transform(
            matches, lambda match, at: F.length(get(gaps, at)) + F.length(match)
        )
        return transform(prefix_sums(steps), scored)

    def proposed(matches: Column) -> Column:
        spans = let(
            split(text, recogniser.pattern), lambda gaps: located(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    marked = exists(lit(list(recogniser.markers)), lambda marker: text.contains(marker))
    matches = regexp_extract_all(text, lit(recogniser.pattern), 0)
    return ifnull(when(marked, let(matches, proposed)), array())


def _score(recogniser: Recogniser, before: Column, after: Column) -> Column:
    reach = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, reach), left(after, reach))

    def mentions(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    change = CONTEXT_BONUS * mentions(
        recogniser.cues
    ) - NEGATIVE_CONTEXT_PENALTY * mentions(_NEGATIVE_CONTEXT_PATTERN)
    return least(F.round(recogniser.score + change, 4), lit(1.0))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Cut the text in UTF-32, where a code point is reached without counting up to it."""

    def pieces(wide: Column) -> Column:
        def piece(part: Column, at: Column) -> Column:
            cut = substring(
                wide, 4 * part["start"] + 1, 4 * (part["end"] - part["start"])
            )
            kept = decode(concat(lit("\N{BOM}".encode("utf-32-be")), cut), "UTF-32")
            mask = concat(lit("<"), upper(get(spans, at)["kind"]), lit(">"))
            return concat_ws("", kept, mask)

        return transform(complement_spans(spans, shiftright(F.length(wide), 2)), piece)

    return array_join(let(encode(make_valid_utf8(text), "UTF-32"), pieces), "")
