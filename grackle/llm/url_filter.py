"""Judge web addresses by host and path rules, then by a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
from pyspark.sql import DataFrame

from grackle.llm.text import map_rows
from pyspark.sql.types import _parse_datatype_string

#: Rules as host/path with their verdicts; the longest that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Terms that alone reject an address, and terms of which two different ones do.
STRICT_TERMS = [
    "adult", "casino", "escort", "hentai", "malware", "nude", "phishing", "porn", "sex", "spam", "viagra", "warez", "xxx",
]
SOFT_TERMS = [
    "ads", "bet", "bets", "bonus", "cheap", "click", "credit", "dating", "deal", "deals", "discount", "free", "jackpot",
    "loan", "loans", "lottery", "pill", "pills", "poker", "promo", "torrent", "track", "tracker", "win", "winner",
]
SOFT_LIMIT = 2

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of ``url``; both empty for null or without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")


def rule_table(rules: Iterable[str]) -> dict[str, list[str]]:
    """Paths of the rules for each host, longest first."""
    table: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        table.setdefault(host, []).append(slash + path)
    return {host: sorted(paths, key=len, reverse=True) for host, paths in table.items()}


def fitting_rule(table: dict[str, list[str]], host: str, path: str) -> str | None:
    """The longest rule for ``host`` or a domain above it whose path begins ``path``."""
    best = None
    while host:
        rule = next((host + p for p in table.get(host, ()) if path.startswith(p)), None)
        if rule and (best is None or len(rule) > len(best)):
            best = rule
        host = host.partition(".")[2]
    return best


class Vocabulary:
    """Weighted terms found as whole words in one pass over an address."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], limit: int = SOFT_LIMIT):
        self.limit = limit
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (limit, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rejects(self, url: str) -> bool:
        """Whether the distinct whole-word terms in ``url`` weigh ``limit`` or more."""
        text = url.lower()
        found = {}
        if len(self.terms):
            for end, (term, weight) in self.terms.iter(text):
                start = end - len(term)
                if (start < 0 or not text[start].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
                    found[term] = weight
        return sum(found.values()) >= self.limit


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row.

    A null url, or one without ``://``, fits no rule; the vocabulary then
    judges its text.  Repeated rows are judged alike.
    """
    rules, table = dict(rules), rule_table(rules)
    strict, soft = list(strict), list(soft)
    key = pages.schema["page_id"].dataType.simpleString()
    schema = _parse_datatype_string(f"page_id {key}, host string, path string, rule string, verdict string")

    def judge(ids: list, urls: list[str | None]) -> Iterator[tuple]:
        vocabulary = Vocabulary(strict, soft)
        for page_id, url in zip(ids, urls):
            host, path = host_and_path(url)
            rule = fitting_rule(table, host, path)
            verdict = rules[rule] if rule else "block" if vocabulary.rejects(url or "") else "allow"
            yield page_id, host, path, rule, verdict

    return map_rows(pages, ["page_id", "url"], schema, judge, rows=10_000)
