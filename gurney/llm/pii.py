"""Personal data in texts: emails, IP addresses, payment cards and phone numbers.

Strict patterns find the spans that always count. Looser patterns propose
further candidates, such as ``name (at) host (dot) org`` or a phone number
without its country code. Three labelers vote on every candidate, strict or
loose: its form, a gazetteer (issuer and country prefixes, top-level domains)
and the words before it. Spark counts how often each combination of votes
occurs; expectation-maximisation estimates from these counts how reliable each
labeler is and how likely a combination is personal data. A logistic classifier
fitted to those likelihoods decides which loose candidates become spans.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gurney.llm.tables import bundle, extended, read, stage

KINDS = ("email", "ip", "card", "phone")

# The patterns give the leftmost longest matches in time linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

_SPELLED = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}", re.I)
_NUMBER = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")

#: Words that announce personal data of a kind, and words that announce other numbers.
CUES = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write to|courriel|correo|kontakt)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|address|client|login)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(tel|phone|call|mobile|fax|cell|whatsapp|telefon|téléphone|teléfono)\b", re.I),
}
OTHER_NUMBERS = re.compile(r"\b(isbn|issn|order|invoice|version|ref|page|id|no|nr|serial|doi)\b", re.I)
#: Common top-level domains, and first digits of card issuers.
DOMAINS = frozenset("com org net edu gov io info biz de fr es uk eu us".split())
ISSUERS = frozenset("3456")
CONTEXT = 32
LABELERS = 3


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the spans that always count, in order."""
    out = []
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        begin = m.start()
        while begin > last and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < m.start():
            out.append((begin, 0, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates, clear of the strict spans and of each other."""
    found = [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)] if re.search(r"[(\[]at[)\]]", text, re.I) else []
    for m in _NUMBER.finditer(text):
        n = sum(map(len, _DIGITS.findall(m[0])))
        found.append((m.start(), 2 if n > 12 else 3, m.end()))
    out, used = [], sorted((s, e) for s, _, e in taken)
    at = end = 0
    for start, kind, stop in sorted(found):
        while at < len(used) and used[at][0] < stop:
            end = max(end, used[at][1])
            at += 1
        if start >= end:
            out.append((start, kind, stop))
            end = stop
    return out


def votes(text: str, start: int, kind: int, end: int, strict: bool) -> int:
    """The labelers' votes on a candidate as one number; each is 0 (no), 1 (no opinion) or 2 (yes)."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits = "".join(_DIGITS.findall(span))
    form = 2 if strict else 0 if kind == 2 else 1
    if kind == 0:
        known = 2 if re.split(r"[^a-z]+", span.lower().rstrip(")]"))[-1] in DOMAINS else 1
    elif kind == 1:
        known = 0 if digits[0] == "0" else 1
    elif kind == 2:
        known = 2 if digits[0] in ISSUERS and len(digits) in (15, 16) else 0
    else:
        known = 2 if span[0] in "+(" else 1 if len(digits) in (10, 11) else 0
    cue = 2 if CUES[KINDS[kind]].search(before) else 0 if OTHER_NUMBERS.search(before) else 1
    return form + 3 * known + 9 * cue


def reliabilities(counts: np.ndarray, passes: int = 100) -> np.ndarray:
    """How likely each combination of votes is personal data, by expectation-maximisation.

    ``counts[v]`` is the number of candidates with combination ``v``. Given the
    truth, labelers vote independently, each with its own rates.
    """
    table = np.array([[v // 3**i % 3 for i in range(LABELERS)] for v in range(3**LABELERS)])
    belief = np.clip(table.mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(passes):
        logs = []
        for side in (belief, 1 - belief):
            weight = counts * side
            logs.append(np.log(weight.sum() + 1))
            for i in range(LABELERS):
                rate = np.bincount(table[:, i], weight, 3) + 1
                logs[-1] = logs[-1] + np.log(rate / rate.sum())[table[:, i]]
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def classifier(counts: np.ndarray, belief: np.ndarray, passes: int = 30) -> np.ndarray:
    """Logistic scores of every combination of votes, fitted to the beliefs with ridge-damped Newton steps."""
    x = np.array([[1.0, *(w == k for w in (v % 3, v // 3 % 3, v // 9) for k in (0, 2))] for v in range(3**LABELERS)])
    beta = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (counts * (belief - p)) - 0.1 * beta
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)) + 1e-6 * counts.sum() * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))


def candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document`` with ``found``: start, end, kind, strict and votes of every candidate."""
    rows = bundle(docs)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32())]))

    def run(batches):
        for batch in batches:
            out = []
            for value in batch.column(0).field(text_column):
                text = value.as_py() or ""
                sure = strict_spans(text)
                spans = [(s, k, e, True) for s, k, e in sure] + [(s, k, e, False) for s, k, e in loose_spans(text, sure)]
                out.append([(s, e, k, strict, votes(text, s, k, e, strict)) for s, k, e, strict in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([[dict(zip(("start", "end", "kind", "strict", "votes"), x)) for x in spans] for spans in out], kind)], ["document", "found"])

    return rows.mapInArrow(run, extended(rows, "found array<struct<start: long, end: long, kind: int, strict: boolean, votes: int>>"))


def find_personal_data(docs: DataFrame, text_column: str = "text", least: float = 0.9) -> DataFrame:
    """Each row of ``docs`` as the struct ``document`` with the personal data in it.

    ``spans`` lists ``start, end, kind, strict`` by start and kind, in code
    points with the end excluded; ``kind`` counts in :data:`KINDS`. Strict
    spans always stay; loose candidates stay when the classifier gives them a
    probability of at least ``least``. All rows are returned; NULL and empty
    texts have no spans.
    """
    found = stage(candidates(docs, text_column), "personal-data")
    seen = found.select(F.explode("found").alias("x")).groupBy("x.kind", "x.votes").count().toArrow().to_pandas()
    accepted = []
    for kind in range(len(KINDS)):
        part = seen[seen["kind"] == kind]
        counts = np.bincount(part["votes"].to_numpy(np.int64), part["count"].to_numpy(float), 3**LABELERS)
        if counts.sum():
            accepted += [kind * 100 + v for v in np.flatnonzero(classifier(counts, reliabilities(counts)) >= least)]
    wanted = F.array(*[F.lit(int(x)) for x in accepted]).cast("array<int>")
    kept = F.filter("found", lambda x: x["strict"] | F.array_contains(wanted, x["kind"] * 100 + x["votes"]))
    return found.select("document", F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), x["strict"].alias("strict"))).alias("spans"))


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind in square brackets.

    Overlapping spans become one replacement. Other columns stay as they are.
    """

    def replace(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, marks in zip(text, spans):
            parts, at = [], 0
            for m in marks:
                if m["start"] >= at:
                    parts += [value[at:m["start"]], f"[{KINDS[m['kind']]}]"]
                at = max(at, m["end"])
            out.append("".join(parts) + value[at:] if parts else value)
        return pd.Series(out, dtype=object)

    found = find_personal_data(docs, text_column)
    text = F.pandas_udf(replace, StringType())(F.col("document")[text_column], "spans")
    return found.select(*[text.alias(c) if c == text_column else F.col("document")[c].alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data, as counts and as ``kind:start:end`` lists."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])
    strict = F.filter("spans", lambda x: x["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    kinds = F.transform(strict, lambda x: x["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, F.lit(i))) for i in range(len(KINDS))]
    counts = [n.alias(f"n_{kind}") for n, kind in zip(counts, KINDS)]
    return found.select(F.col("document.doc_id").alias("doc_id"), *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))
