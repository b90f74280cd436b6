"""Personal data and secrets by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Looser patterns add candidates, such as a card number with a typing error, or
a long run of letters and digits that may be a password or an access token.
Labelers then vote on each candidate: the strict pattern, lists of known
prefixes and reserved ranges, and the words before it. Expectation-maximisation
estimates how reliable each labeler is from how they agree, without any
labelled data, and a logistic regression trained on its estimates decides.
Strict matches always stay.

Both steps learn from counts of vote patterns over all documents. There are
few different patterns, so the counts fit on the driver at any size.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
MIN_PROBABILITY = 0.9
EM_ROUNDS = 50
PRIOR_VOTES = 5.0

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_PHONE = re.compile(r"(?<![\w+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w])")
LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+")
DIGIT = re.compile(r"[0-9]")
# Long words with a digit, and the name that one is assigned to, as in token = "...".
LONG_CODE = re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}", re.ASCII)
ASSIGNED = re.compile(r"([A-Za-z_][\w-]{0,40})[\"']? ?[:=]>? ?[\"']?\Z")

# Words that often stand before each kind, and words that speak against all of them.
CUES = {
    "email": ("mail", "contact", "write", "@"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "pay"),
    "phone": ("tel", "phone", "call", "fax", "mobile"),
    SECRET: ("login", "token", "secret", "password", "key", "bearer"),
}
AGAINST = ("version", "release", "isbn", "order", "invoice", "token", "key", "id")
AGAINST_SECRET = ("version", "release", "isbn", "order", "invoice", "commit", "checksum", "digest", "sha", "md5", "uuid", "http", "https")
# Parts of names that hold credentials, and how the tokens of well-known issuers begin.
CREDENTIALS = ("token", "secret", "passw", "pwd", "apikey", "api_key", "api-key", "access_key", "private_key", "credential", "auth")
TOKEN_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "hf_", "npm_", "pypi-", "sk-", "sk_live_", "xoxb-", "xoxp-")
# First digits of the large card networks.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
# First parts of addresses that are private, local or reserved.
RESERVED_IP = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

SPAN = "kind: string, first: int, last: int, base: boolean, votes: string"


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        n = int(c) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, looking only around each @."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return out


def candidates(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, strict) of every possible item, by start and then kind."""
    found = [("email", a, b, True) for a, b in strict_emails(text)]
    if "at" in text and ("[at]" in text or "(at)" in text):
        found += [("email", *m.span(), False) for m in LOOSE_EMAIL.finditer(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
                found.append(("ip", *m.span(), True))
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group()) if m.end() - m.start() <= 37 else ""
            if 14 <= len(digits) <= 19:
                found.append(("card", *m.span(), passes_luhn(digits)))
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m.group())) <= 15:
                found.append(("phone", *m.span(), True))
        found += [("phone", *m.span(), False) for m in LOOSE_PHONE.finditer(text)]
    strict = [(a, b) for _, a, b, sure in found if sure]
    found = [x for x in found if x[3] or not any(a < x[2] and x[1] < b for a, b in strict)]
    if DIGIT.search(text):
        # Digits inside a secret may look like a card number; both are kept.
        found += [(SECRET, *m.span(), False) for m in LONG_CODE.finditer(text) if re.search("[A-Za-z]", m.group())]
    return sorted(found, key=lambda x: (x[1], (*KINDS, SECRET).index(x[0])))


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """One letter for each labeler: y for personal data, n against it, - for no opinion."""
    value, before = text[start:end], text[max(0, start - 30) : start].lower()
    pattern = "y" if strict else "n"
    if kind == SECRET:
        # Assigned to the name of a credential, which counts like a strict match when reliabilities are estimated.
        name = ASSIGNED.search(text[max(0, start - 60) : start])
        pattern = "y" if name and any(c in name.group(1).lower() for c in CREDENTIALS) else "n"
        known = "y" if value.startswith(TOKEN_PREFIXES) else "-"
    elif kind == "card":
        known = "y" if value.startswith(CARD_PREFIXES) else "n"
    elif kind == "ip":
        known = "n" if value.startswith(RESERVED_IP) else "-"
    elif kind == "phone":
        known = "n" if "555" in value else "-"
    else:
        known = "n" if "example" in value.lower() else "-"
    cue = "y" if any(w in before for w in CUES[kind]) else "-"
    against = "n" if any(re.search(rf"\b{w}\b", before) for w in (AGAINST_SECRET if kind == SECRET else AGAINST)) else "-"
    edge = "n" if text[end : end + 1].isalnum() or text[max(0, start - 1) : start].isalnum() else "y"
    return pattern + known + cue + against + edge


def spans_column(text: Column) -> Column:
    """All candidates in each whole text, with the labelers' votes; a null text has none."""

    @F.arrow_udf(f"array<struct<{SPAN}>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            t = value.as_py() or ""
            keys = ("kind", "first", "last", "base", "votes")
            rows.append([dict(zip(keys, (*c, votes(t, *c)), strict=True)) for c in candidates(t)])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("base", pa.bool_()), ("votes", pa.string())])))

    return found(text)


def labeler_estimates(patterns: list[str], counts: np.ndarray) -> np.ndarray:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    Each labeler has a chance for each vote given the truth; votes are taken
    as independent given the truth. Strict matches are certain throughout;
    other candidates start as unlikely, less so with each vote in favour.
    """
    table = np.array([[v == letter for letter in "yn-" for v in p] for p in patterns], float)
    strict = np.array([p[0] == "y" for p in patterns])
    truth = np.where(strict, 1.0, [0.05 + 0.15 * p.count("y") for p in patterns])
    labelers = len(patterns[0])
    for _ in range(EM_ROUNDS):
        score = []
        for belief in (truth, 1 - truth):
            given = (table * (belief * counts)[:, None]).sum(0).reshape(3, labelers) + PRIOR_VOTES
            chance = (given / given.sum(0)).reshape(-1)
            score.append(table @ np.log(chance) + np.log((belief * counts).sum() + PRIOR_VOTES))
        truth = np.where(strict, 1.0, 1 / (1 + np.exp(np.clip(score[1] - score[0], -50, 50))))
    return truth


def span_classifier(patterns: list[str], truth: np.ndarray, counts: np.ndarray) -> dict[str, float]:
    """Logistic regression on the votes, trained on the estimates; its probability for each pattern."""
    x = np.array([[1.0, *[float(v == letter) for letter in "yn" for v in p]] for p in patterns])
    weight, beta = np.minimum(counts, 1e6) / counts.sum(), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (weight * (truth - p)) - 1e-3 * beta)
    return dict(zip(patterns, (1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))).tolist(), strict=True))


def fit(docs: DataFrame) -> list[str]:
    """The keys "kind:votes" that the trained classifier accepts, learned from all documents."""
    found = docs.select(F.explode(spans_column(F.col("text"))).alias("s"))
    rows = found.groupBy("s.kind", "s.votes").count().collect()
    accepted = []
    for kind in (*KINDS, SECRET):
        own = sorted((r["votes"], r["count"]) for r in rows if r["kind"] == kind)
        if own:
            patterns, counts = [p for p, _ in own], np.array([n for _, n in own], float)
            model = span_classifier(patterns, labeler_estimates(patterns, counts), counts)
            accepted += [f"{kind}:{p}" for p, probability in model.items() if probability >= MIN_PROBABILITY]
    return accepted


def accepted_spans(text: Column, accepted: list[str]) -> Column:
    """The strict matches and the further candidates that the classifier accepts."""
    known = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<string>")
    return F.filter(
        spans_column(text), lambda s: s["base"] | F.array_contains(known, F.concat(s["kind"], F.lit(":"), s["votes"]))
    )


def redacted(text: str, accepted: set[str]) -> str:
    """The text with strict matches and accepted candidates replaced; where items overlap, the first one names them all."""
    parts, at = [], 0
    for kind, first, last, strict in candidates(text):
        if strict or f"{kind}:{votes(text, kind, first, last, strict)}" in accepted:
            if first >= at:
                parts += [text[at:first], f"[{kind}]"]
            at = max(at, last)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, as in [email]; n_chars follows the new text.

    Null texts stay null. Items are found and replaced in one step, so that a
    task needs one Python worker and the spans never leave it.
    """
    accepted = set(fit(docs))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        values = (value.as_py() for value in texts)
        return pa.array((None if t is None else redacted(t, accepted) for t in values), pa.string())

    text = replaced(F.col("text"))
    clean = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def _strict(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["base"] & (span["kind"] == kind)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in each document.

    Returns doc_id, the number of strict matches of each kind, a digest of
    them, and spans: all accepted items as kind:start:end, comma-joined.
    n_secret counts the accepted secrets and n_spans all accepted items.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", accepted_spans(F.col("text"), fit(docs)).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    base = F.filter("s", lambda s: s["base"])
    return found.select(
        "doc_id",
        *[F.size(F.filter("s", _strict(kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("s")).alias("spans"),
        F.size(F.filter("s", lambda s: s["kind"] == SECRET)).cast("bigint").alias("n_secret"),
        F.size("s").cast("bigint").alias("n_spans"),
    )
