"""Finding personal data in texts by weak supervision.

Everything that touches texts is a built-in Spark expression. Four strict
patterns give the base spans. Looser candidates are judged by labelers whose
reliability is estimated from how they agree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.session import written

# Base kinds in the order in which spans with one start are listed: pattern,
# a text that every match contains, and the test that a match must pass.
# Possessive quantifiers keep long texts from exhausting the regex stack; a
# match can start only at the start of its run or where the last one ended.
BASE_KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "@", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
           r"m.value RLIKE r'^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
           r"([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "",
             "length(translate(m.value, ' -', '')) BETWEEN 12 AND 19 AND luhn_check(translate(m.value, ' -', ''))"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+",
              "length(translate(m.value, '+ ().-', '')) BETWEEN 9 AND 15"),
}
# Candidates beyond the base kinds: numbers of 7 to 19 digits with usual
# separators, and mail addresses with the @ spelt out.
CANDIDATE = (r"(?<![0-9A-Za-z.])(?:[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])"
             r"|[A-Za-z0-9._-]{2,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9.-]{4,})")
DIGITS = "regexp_replace(c.value, '[^0-9]', '')"
# Each labeler votes 1 (personal), 0 (not) or -1 (no opinion).
LABELERS = {
    # Layouts: spelt-out address, national phone, social security and card
    # groups against dates, years and decimal numbers.
    "layout": r"""CASE WHEN c.value RLIKE r'[\[(]at[\])]' THEN 1
        WHEN c.value RLIKE r'^([(]?[0-9]{3}[)]?[-. ][0-9]{3}[-. ][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}([- ][0-9]{4}){3})$' THEN 1
        WHEN c.value RLIKE r'^[0-9]{4}[-. ][0-9]{1,2}[-. ][0-9]{1,2}$|^[0-9]{1,2}[-. ][0-9]{1,2}[-. ][0-9]{4}$|^([0-9]{4}[- ])+[0-9]{4}$|^[0-9]+[.][0-9]+$' THEN 0
        ELSE -1 END""",
    # Gazetteer: issuer prefixes of payment cards at their lengths, mail
    # endings in wide use.
    "gazetteer": rf"""CASE WHEN {DIGITS} RLIKE r'^(4[0-9]{{15}}|5[1-5][0-9]{{14}}|3[47][0-9]{{13}}|6011[0-9]{{12}})$' THEN 1
        WHEN c.value RLIKE r'(com|org|net|edu|gov|io|de|fr|es|uk)$' THEN 1
        WHEN {DIGITS} RLIKE r'^(0+|1+|1234567[0-9]*|97[89][0-9]{{10}})$' THEN 0 ELSE -1 END""",
    # Context: words in front that announce personal or other numbers.
    "context": r"""CASE WHEN c.before RLIKE r'(?i)\b(phone|tel|call|mobile|cell|fax|card|visa|mastercard|account|iban|ssn|passport|mail|contact|telefon|tarjeta|carte|karte|konto)\b[^0-9]*$' THEN 1
        WHEN c.before RLIKE r'(?i)(\b(version|isbn|issn|page|figure|table|section|chapter|rfc|order|invoice|item|size|total|price|eur|usd)\b[^0-9]*|[$€£#=]\x20?)$' THEN 0
        ELSE -1 END""",
}
# Features of the span classifier, each with few values.
FEATURES = {
    "digits": f"length({DIGITS})",
    "groups": r"least(size(split(c.value, r'[^0-9A-Za-z]+')), 6)",
    "lead": "CASE WHEN c.value LIKE '+%' THEN 10 ELSE coalesce(try_cast(left(" + DIGITS + ", 1) AS int), -1) END",
}
EM_ROUNDS = 50


def match_spans(text: str, pattern: str) -> str:
    """SQL for the matches of ``pattern`` in the column ``text``.

    An array of (start, end, value, before): code point offsets and up to 40
    characters in front. The texts between matches come from ``split``; sums
    over their lengths give the offsets, in blocks of 256 matches, so that a
    text with very many matches takes time in proportion. A one-element array
    holds what a lambda uses more than once.
    """
    return f"""transform(array(struct(split({text}, r'{pattern}', -1) AS gaps,
                                     regexp_extract_all({text}, r'{pattern}', 0) AS hits)), f ->
        transform(array(zip_with(f.hits, slice(f.gaps, 1, size(f.hits)),
                                 (h, g) -> struct(length(g) AS gap, length(h) AS size, h AS value, right(g, 40) AS before))), s ->
          flatten(transform(sequence(0, size(s), 256), c ->
            transform(array(struct(aggregate(slice(s, 1, c), 0, (a, x) -> a + x.gap + x.size) AS ahead,
                                   slice(s, c + 1, 256) AS part)), b ->
              transform(b.part, (x, i) ->
                transform(array(b.ahead + x.gap + aggregate(slice(b.part, 1, i), 0, (a, y) -> a + y.gap + y.size)), p ->
                  struct(p AS start, p + x.size AS end, x.value AS value, x.before AS before))[0]))[0])))[0])[0]"""


def base_spans(text: str) -> str:
    """SQL for the base spans of ``text`` as sorted (start, kind number, end)."""
    none = "CAST(array() AS array<struct<start: int, kind: int, end: int>>)"
    kinds = []
    for number, (pattern, needs, test) in enumerate(BASE_KINDS.values()):
        likely = f"contains({text}, '{needs}')" if needs else "true"
        kinds.append(f"""CASE WHEN {likely} AND {text} RLIKE '[0-9@]' THEN transform(
            filter({match_spans(text, pattern)}, m -> {test}),
            m -> struct(m.start AS start, {number} AS kind, m.end AS end)) ELSE {none} END""")
    return f"array_sort(concat({', '.join(kinds)}))"


def labeler_reliability(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """How likely each combination of votes means personal data.

    ``patterns`` counts the candidates per combination, 27 at most.
    Expectation-maximisation alternates between the probability of each
    combination and, from those, every labeler's rates of voting for and
    against personal and other candidates. It starts from the majority vote.
    """
    chance = {votes: (1 + sum(v == 1 for v in votes)) / (2 + sum(v >= 0 for v in votes)) for votes, _ in patterns}
    for _ in range(EM_ROUNDS):
        yes = 1 + sum(chance[v] * n for v, n in patterns)
        no = 1 + sum((1 - chance[v]) * n for v, n in patterns)
        new = {}
        for votes, _ in patterns:
            odds = math.log(yes / no)
            for k, vote in enumerate(votes):
                if vote >= 0:
                    # Smoothed towards labelers that are right 4 times in 5.
                    right = 4 if vote else 1
                    seen = [(chance[v], n) for v, n in patterns if v[k] == vote]
                    odds += math.log((right + sum(c * n for c, n in seen)) / (5 + yes))
                    odds -= math.log((5 - right + sum((1 - c) * n for c, n in seen)) / (5 + no))
            new[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        chance = new
    return chance


def _lookup(values: dict, key: str) -> str:
    """SQL for a value from a small table, 0 for other keys."""
    if not values:
        return "0.0D"
    cases = " ".join(f"WHEN {k} THEN {v!r}D" for k, v in sorted(values.items()))
    return f"CASE {key} {cases} ELSE 0.0D END"


def span_classifier(found: DataFrame) -> str:
    """Train the span classifier; returns the SQL of its log-odds for ``c``.

    Votes give each candidate a probability; a naive Bayes classifier learns
    from those which span features go with personal data. Its tables have one
    entry per feature value (under 40 in all).
    """
    votes = found.selectExpr("explode(candidates) AS c").selectExpr(
        *[f"{sql} AS {name}" for name, sql in LABELERS.items()],
        *[f"{sql} AS {name}" for name, sql in FEATURES.items()])
    counts = votes.groupBy(*LABELERS, *FEATURES).count().collect()
    by_votes: dict[tuple[int, ...], int] = {}
    for row in counts:
        key = tuple(row[name] for name in LABELERS)
        by_votes[key] = by_votes.get(key, 0) + row["count"]
    chance = labeler_reliability(sorted(by_votes.items()))
    inputs = [*LABELERS, *FEATURES]
    sql = {**LABELERS, **FEATURES}
    yes = 1 + sum(chance[tuple(r[n] for n in LABELERS)] * r["count"] for r in counts)
    no = 1 + sum((1 - chance[tuple(r[n] for n in LABELERS)]) * r["count"] for r in counts)
    terms = [f"{math.log(yes / no)!r}D"]
    for name in inputs:
        sums: dict[int, list[float]] = {}
        for r in counts:
            p = chance[tuple(r[n] for n in LABELERS)]
            pair = sums.setdefault(r[name], [0.0, 0.0])
            pair[0] += p * r["count"]
            pair[1] += (1 - p) * r["count"]
        odds = {v: math.log((a + 0.5) / (yes + 1)) - math.log((b + 0.5) / (no + 1)) for v, (a, b) in sums.items()}
        terms.append(_lookup(odds, f"({sql[name]})"))
    return " + ".join(f"({t})" for t in terms)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Where each text holds personal data.

    Base spans are mail addresses, IPv4 addresses, payment cards that pass
    their check digit, and international phone numbers. The span classifier
    adds candidates that it takes for personal data and that touch no base
    span, as kind ``other``.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``, ``base_sha256`` (of the base spans as text) and
    ``spans``, all spans as ``kind:start:end`` by start, in code points, end
    exclusive. A NULL or empty text has none. Other columns are ignored.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text")
    found = written(texts.selectExpr(
        "doc_id", f"{base_spans('text')} AS base",
        f"""CASE WHEN text RLIKE r'[0-9][^A-Za-z]{{5,}}[0-9]|[\\[(]at[\\])]' THEN {match_spans('text', CANDIDATE)} END
            AS candidates"""), "personal-spans")
    score = span_classifier(found)
    names = f"array({', '.join(repr(k) for k in [*BASE_KINDS, 'other'])})"
    listed = "array_join(transform({0}, s -> concat({1}[s.kind], ':', s.start, ':', s.end)), ',')"
    kept = f"""transform(filter(coalesce(candidates, array()), c -> {score} > 0
                 AND NOT exists(base, s -> s.start < c.end AND c.start < s.end)),
                 c -> struct(c.start AS start, {len(BASE_KINDS)} AS kind, c.end AS end))"""
    return found.selectExpr(
        "doc_id", *[f"CAST(size(filter(base, s -> s.kind = {k})) AS long) AS n_{name}"
                    for k, name in enumerate(BASE_KINDS)],
        f"sha2({listed.format('base', names)}, 256) AS base_sha256",
        f"{listed.format(f'array_sort(concat(base, {kept}))', names)} AS spans")


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data found in every document."""
    return personal_spans(read_table(spark, tables_dir, "documents"))
