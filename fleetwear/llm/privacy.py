"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a SQL expression over the text column. Patterns start only where a run of their characters starts and use
possessive repeats, so a long run without a match costs one pass. ``regexp_extract_all`` gives the matches and ``split``
what lies between them, which together give each match's position and the words before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = "translate(m, ' -', '')"
_LUHN = f"""length({_DIGITS}) BETWEEN 13 AND 19 AND aggregate(transform(sequence(1, length({_DIGITS})),
    i -> int(substring({_DIGITS}, -i, 1)) * if(i % 2 = 0, 2, 1)), 0L, (s, x) -> s + x div 10 + x % 10) % 10 = 0"""
_IBAN = "replace(m, ' ', '')"
#: Country and check digits move to the end, letters count from A = 10, and the remainder by 97 must be 1.
_MOD_97 = f"""length({_IBAN}) BETWEEN 15 AND 34 AND aggregate(transform(sequence(1, length({_IBAN})),
    i -> ascii(substring(concat(substring({_IBAN}, 5), left({_IBAN}, 4)), i, 1))), 0,
    (s, c) -> if(c >= 65, s * 100 + c - 55, s * 10 + c - 48) % 97) = 1"""
#: Countries by the length of their account numbers, which tells a number's end from the words after it.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|CR|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_IBAN_OF_COUNTRY = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, c in _IBAN_COUNTRIES.items())
_IBAN_OF_OTHERS = rf"(?!{'|'.join(_IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a check of a match ``m``, a text without which nothing can match, its
    score, and the words before it that raise the score by 0.3."""

    name: str
    pattern: str
    check: str
    needs: str
    score: float
    words: str
    base: bool = False


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", "@", 0.7,
         "mail|contact|write", base=True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"m RLIKE r'^{_PART}(\.{_PART}){{3}}$'", ".", 0.6,
         "ip|host|server|address|login", base=True),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", _LUHN, "", 0.7, "card|visa|master|credit|debit|pay", base=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(regexp_replace(m, '[^0-9]', '')) BETWEEN 9 AND 15", "+", 0.6,
         "phone|tel|call|mobile|fax", base=True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN_OF_COUNTRY}|{_IBAN_OF_OTHERS})(?![A-Za-z0-9])", _MOD_97, "",
         0.7, "iban|account|bank|transfer"),
    Kind("local_phone", r"(?<![0-9(])(?<!\+[0-9]{1,3}[\x20.-]{0,2})\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         "true", "", 0.3, "phone|tel|call|mobile|fax"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "m NOT RLIKE '^(000|666|9)|-00-|-0000$'", "", 0.3,
         "ssn|social security|national id|tax id"),
)
LEAST_SCORE = 0.5
CONTEXT = 40  # characters before a match that are searched for its words
LEADS = 15  # matches whose texts, of three characters or more with what lies between them, surely fill the context
BLOCK = 128


def _spans(kind: Kind, text: str) -> str:
    """SQL for the spans of one kind. ``let`` gives an expression that is used several times a name."""
    def let(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    # Running sums in blocks: a list that grows item by item is copied each time, which a long list cannot afford.
    sums = "aggregate({}, array(0L), (s, n) -> concat(s, array(element_at(s, -1) + n)))".format
    blocks = f"transform(sequence(0, size(found) - 1, {BLOCK}), b -> {sums(f'slice(lengths, b + 1, {BLOCK})')})"
    ends = f"transform(found, (m, i) -> bases[i div {BLOCK}] + blocks[i div {BLOCK}][i % {BLOCK} + 1])"
    before = f"right(array_join(slice(leads, greatest(i + 2 - {LEADS}, 1), least(i + 1, {LEADS})), ''), {CONTEXT})"
    span = f"""struct('{kind.name}' AS kind, ends[i] - length(m) AS start, ends[i] AS end,
        {kind.score}D + if(lower({before}) RLIKE '{kind.words}', 0.3D, 0D) AS score)"""
    spans = f"filter(transform(found, (m, i) -> if({kind.check}, {span}, NULL)), x -> x IS NOT NULL)"
    located = let("between", f"split({text}, r'{kind.pattern}', -1)", let(
        "lengths", "transform(found, (m, i) -> bigint(length(between[i]) + length(m)))", let(
            "leads", f"transform(between, (t, i) -> right(concat(coalesce(get(found, i - 1), ''), t), {CONTEXT}))", let(
                "blocks", blocks, let("bases", sums("transform(blocks, b -> element_at(b, -1))"), let("ends", ends, spans))))))
    matched = let("found", f"regexp_extract_all({text}, r'{kind.pattern}', 0)", f"if(size(found) = 0, NULL, {located})")
    return f"if({f"contains({text}, '{kind.needs}')" if kind.needs else 'true'}, {matched}, NULL)"


def find_personal_data(docs: DataFrame, text: str = "text") -> Column:
    """Spans (kind, start, end, score) of a text column, by kind as listed, then by place.

    Places count code points from 0, the end is exclusive. Kinds marked ``base`` are found whatever their score, the
    others from LEAST_SCORE on. A null or empty text has no spans.
    """
    whole = f"coalesce(string(`{text}`), '')"
    nothing = "CAST(array() AS array<struct<kind: string, start: bigint, end: bigint, score: double>>)"
    parts = [f"coalesce({_spans(k, whole)}, {nothing})" if k.base else
             f"filter(coalesce({_spans(k, whole)}, {nothing}), s -> s.score >= {LEAST_SCORE}D)" for k in KINDS]
    return F.expr(f"concat({', '.join(parts)})")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): counts per base kind, all spans as text, a digest of the base ones, the top score."""
    found = docs.select("doc_id", find_personal_data(docs).alias("found"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    names = [k.name for k in KINDS if k.base]
    base = "filter(found, s -> s.kind IN ({}))".format(", ".join(f"'{n}'" for n in names))
    return found.select(
        "doc_id", *[F.expr(f"bigint(size(filter(found, s -> s.kind = '{n}')))").alias(f"n_{n}") for n in names],
        F.sha2(F.expr(listed(base)), 256).alias("base_sha256"), F.expr(listed("found")).alias("spans"),
        F.expr("array_max(transform(found, s -> s.score))").alias("top_score"))
