"""Personal data in texts, found with column expressions only.

Regular expressions propose spans, checksums confirm them (Luhn for card
numbers, mod-97 for IBANs), and words shortly before a span raise the score of
patterns that are ambiguous on their own. Spans whose score reaches
``THRESHOLD`` are kept. Everything runs inside the JVM.

Positions are counted in code points, with exclusive ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.6
CONTEXT_CHARS = 40


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _is_ip(hit: Column) -> Column:
    return hit.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$")


def _is_card(hit: Column) -> Column:
    digits = _digits(hit)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(10, 15)


def _is_iban(hit: Column) -> Column:
    """The number moved to read check digits last, letters as 10 to 35, leaves 1 modulo 97."""
    compact = F.replace(hit, F.lit(" "))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    step = lambda acc, c: F.when(c.between("0", "9"), acc * 10 + F.ascii(c) - 48).otherwise(acc * 100 + F.ascii(c) - 55) % 97
    return F.length(compact).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(step(acc, c))) == 1)


@dataclass(frozen=True)
class Detector:
    """One kind of personal data.

    ``pattern`` may only match where ``gate``, a cheap test of the whole text,
    holds. ``score`` is the confidence without context; ``context`` is a
    pattern of words that adds ``boost`` when found shortly before the span.
    """

    kind: str
    pattern: str
    gate: str
    check: object = None
    score: float = 0.9
    context: str = ""
    boost: float = 0.0


# Repetitions are possessive, so long inputs neither backtrack nor recurse; a
# match starts at the beginning of a run of its characters or where the last one ended.
BASE = (
    Detector("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip, 0.7, r"\b(?:ip|host|server|address)\b", 0.2),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card, 0.8, r"\b(?:card|visa|credit|payment)\b", 0.2),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone, 0.8, r"\b(?:phone|tel|call|mobile|fax)\b", 0.2),
)
ADDED = (
    Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "",
             _is_iban, 0.9),
    Detector("phone", r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "", None,
             0.3, r"\b(?:phone|telephone|tel|call|mobile|cell|fax|whatsapp)\b", 0.5),
    Detector("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", None,
             0.3, r"\b(?:ssn|social security)\b", 0.6),
)
KINDS = tuple(dict.fromkeys(d.kind for d in BASE + ADDED))


BLOCK = 64
#: Characters that are redacted at once.
CUT = 4096


def _add(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _span(detector: Detector, hit: Column, left: Column, start: Column) -> Column:
    """The scored span of one match; ``left`` is the text between the last match and this one."""
    score = F.lit(detector.score)
    if detector.context:
        near = F.lower(F.right(left, F.lit(CONTEXT_CHARS)))
        score = score + F.when(near.rlike(detector.context), detector.boost).otherwise(0.0)
    valid = detector.check(hit) if detector.check else F.lit(True)
    return F.struct(start.alias("start"), F.lit(KINDS.index(detector.kind)).alias("rank"), F.lit(detector.kind).alias("kind"),
                    (start + F.length(hit)).alias("end"), F.when(valid, score).otherwise(0.0).alias("score"))


def _with_spans(docs: DataFrame, text_col: str, detectors: tuple[Detector, ...]) -> tuple[DataFrame, list[str]]:
    """Add one temporary column of checked spans per detector, and return their names.

    Splitting a text at its matches gives the pieces between them. Their
    lengths give the positions, summed in blocks so that texts with very many
    matches stay cheap; their ends give the context words. Each step is a
    column of its own because lambda bodies are evaluated per element.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    steps: list[dict[str, Column]] = [{} for _ in range(6)]
    names = []
    for i, d in enumerate(detectors):
        hits, left, lengths, totals, starts, spans = (f"_{d.kind}{i}_{x}" for x in ("hits", "left", "lengths", "totals", "starts", "spans"))
        possible = F.contains(text, F.lit(d.gate)) if d.gate else F.lit(True)
        none = F.array().cast("array<string>")
        blocks = F.sequence(F.lit(0), F.floor(F.size(hits) / BLOCK).cast("int"))
        block = lambda at: F.floor(at / BLOCK).cast("int")
        steps[0][hits] = F.when(possible, F.regexp_extract_all(text, F.lit(d.pattern), F.lit(0))).otherwise(none)
        steps[1][left] = F.when(F.size(hits) > 0, F.split(text, d.pattern, -1)).otherwise(none)
        steps[2][lengths] = F.zip_with(hits, F.slice(left, F.lit(1), F.size(hits)), lambda h, x: F.length(h) + F.length(x))
        steps[3][totals] = F.transform(blocks, lambda b: _add(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))))
        steps[4][starts] = F.transform(blocks, lambda b: _add(F.slice(totals, F.lit(1), b)))
        found = F.transform(hits, lambda h, at: _span(
            d, h, F.get(left, at), F.get(starts, block(at)) + F.length(F.get(left, at))
            + _add(F.slice(lengths, block(at) * BLOCK + 1, at % BLOCK))))
        steps[5][spans] = F.filter(found, lambda s: s["score"] >= THRESHOLD)
        names.append(spans)
    for columns in steps:
        docs = docs.withColumns(columns)
    return docs.drop(*[c for columns in steps[:5] for c in columns]), names


def find_personal_data(docs: DataFrame, text_col: str = "text", base: str = "base_spans", out: str = "spans") -> DataFrame:
    """Add two columns of spans to every row of ``docs``, ordered by start, then kind.

    ``base`` holds e-mail addresses, IPv4 addresses, card numbers and
    international phone numbers. ``out`` holds these and IBANs, social
    security numbers and local phone numbers that do not overlap them. Null
    and empty texts have no spans. Existing columns of these names are replaced.
    """
    docs, names = _with_spans(docs, text_col, BASE + ADDED)
    docs = docs.withColumn(base, F.array_sort(F.concat(*names[:len(BASE)])))
    apart = F.filter(F.concat(*names[len(BASE):]),
                     lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return docs.withColumn(out, F.array_sort(F.concat(F.col(base), apart))).drop(*names)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span in ``text_col`` by its kind in angle brackets; overlapping spans by the first one's kind.

    Null texts stay null and all columns are kept.
    """
    found = find_personal_data(docs, text_col, "_base_spans", "_spans")
    text = F.col(f"`{text_col}`")
    within = lambda s, at: (s["start"] >= at) & (s["start"] < at + CUT)
    # Long texts are redacted in blocks, so that no step copies the whole text. ``upto`` is where the last span so far ends.
    blocks = F.transform(F.sequence(F.lit(0), F.length(text), F.lit(CUT)), lambda at: F.struct(
        at.alias("at"), F.substr(text, at + 1, F.lit(CUT)).alias("text"), F.filter("_spans", lambda s: within(s, at)).alias("spans")))
    state = lambda text, upto: F.struct(text.alias("text"), upto.cast("int").alias("upto"))

    def redact_block(done: Column, block: Column) -> Column:
        rest = lambda upto: F.greatest(upto - block["at"], F.lit(0))
        hide = lambda so_far, s: F.when(s["start"] < so_far["upto"], state(so_far["text"], F.greatest(so_far["upto"], s["end"]))).otherwise(state(
            F.concat(so_far["text"], F.substr(block["text"], rest(so_far["upto"]) + 1, s["start"] - block["at"] - rest(so_far["upto"])),
                     F.lit("<"), F.upper(s["kind"]), F.lit(">")), s["end"]))
        return F.concat(done, F.array(F.aggregate(
            block["spans"], state(F.lit(""), F.element_at(done, -1)["upto"]), hide,
            lambda end: state(F.concat(end["text"], F.substr(block["text"], rest(end["upto"]) + 1, F.lit(CUT))), end["upto"]))))

    parts = F.aggregate(F.col("_blocks"), F.array(state(F.lit(""), F.lit(0))), redact_block)
    return (found.withColumn("_blocks", F.when(F.size("_spans") > 0, blocks))
                 .withColumn(text_col, F.when(F.size("_spans") == 0, text).otherwise(F.array_join(F.transform(parts, lambda p: p["text"]), "")))
                 .drop("_blocks", "_spans", "_base_spans"))
