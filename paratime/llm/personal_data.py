"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, text_job

# Kinds that need no context word, in the order in which spans are listed,
# then kinds that are kept only when their score reaches KEPT_FROM.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
FURTHER_KINDS = ("iban", "short_card", "social_security")
KEPT_FROM = 0.5
CONTEXT_CHARS = 60

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is never entered in its middle, and never given back in
# part: both would only repeat a failure, at quadratic cost on long runs.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Words near a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write", "address"),
    "ip": ("ip", "address", "server", "host", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "short_card": ("card", "amex", "american express", "diners", "credit", "payment"),
    "social_security": ("ssn", "social security", "tax id"),
}
# Score before context: how much a match alone says, after its checksum if it has one.
ALONE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "short_card": 0.3, "social_security": 0.3}
NEARBY = 0.3


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number's two check digits fit."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs without one cost nothing."""
    floor = 0
    while (at := text.find("@", floor)) >= 0:
        run = text[floor:at]
        start = floor + len(run.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that a pattern proposes and a checksum or range, where there is one, confirms."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) <= 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card" if len(digits) >= 16 else "short_card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        compact = m[0].replace(" ", "")
        if 15 <= len(compact) <= 34 and mod_97(compact):
            yield "iban", *m.span()
    for m in SOCIAL_SECURITY.finditer(text):
        yield "social_security", *m.span()


def find_spans(text: str) -> list[dict]:
    """All kept spans of a text, by kind and start, with scores from 0 to 1."""
    found = []
    for kind, start, end in proposals(text):
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
        words = any(re.search(rf"\b{re.escape(w)}", near) for w in CONTEXT[kind])
        score = min(1.0, ALONE[kind] + NEARBY * words)
        if kind in CERTAIN_KINDS or score >= KEPT_FROM:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    order = {k: i for i, k in enumerate(CERTAIN_KINDS + FURTHER_KINDS)}
    return sorted(found, key=lambda s: (order[s["kind"]], s["start"]))


SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_ARROW_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}))


def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(t.as_py() or "") for t in texts], _ARROW_SPANS)


def mark_personal_data(docs: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """Add the personal data of each row's whole text as an array of spans.

    ``start`` and ``end`` (exclusive) count code points. Spans of different
    kinds may overlap. Null and empty texts have an empty array.
    """
    return docs.withColumn(to, F.arrow_udf(_spans, SPANS)(text))


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


@text_job
def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of addresses, cards and phones, and all personal-data spans."""
    found = mark_personal_data(documents(spark, root))
    spans = F.col("personal_data")
    certain = _of_kinds(spans, *CERTAIN_KINDS)
    counts = [F.size(_of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in CERTAIN_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(certain).cast("binary"), 256).alias("base_sha256"), _joined(spans).alias("spans")
    )
