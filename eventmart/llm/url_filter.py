"""Filter web addresses by a weighted vocabulary and by rules for sites.

One automaton finds all terms in the host and path of an address. A term counts
only where no letter stands before or after it, so "adult" is not found in
"adulthood", and counts once however often it occurs. Strict terms weigh enough
to block an address alone; soft terms block it when several different ones
meet. Rules for a host and the beginning of a path come before the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Words of addresses that offer pornography, gambling, spam or stolen software.
STRICT_TERMS = (
    "bdsm", "camgirl", "camgirls", "casino", "casinos", "cracked", "escort", "escorts", "gambling", "hentai", "keygen",
    "malware", "milf", "nude", "nudes", "phishing", "porn", "porno", "pornography", "slots", "spam", "sportsbook",
    "viagra", "warez", "xxx",
)
# Words that are common in such addresses and in advertising, but also elsewhere.
SOFT_TERMS = (
    "ad", "adult", "ads", "advert", "adverts", "affiliate", "babes", "banner", "bet", "bets", "betting", "bonus", "cam",
    "cams", "cash", "cheap", "click", "coupon", "crack", "deal", "deals", "dating", "discount", "download", "drugs",
    "erotic", "free", "girls", "hack", "hot", "jackpot", "loan", "loans", "lottery", "meds", "payday", "pharmacy",
    "pill", "pills", "poker", "popup", "promo", "replica", "sex", "sexy", "singles", "torrent", "track", "tracker",
    "tracking", "win", "winner",
)
# Total weight of different terms at which an address is blocked.
BLOCK_AT = 2
VOCABULARY = {**dict.fromkeys(SOFT_TERMS, 1), **dict.fromkeys(STRICT_TERMS, BLOCK_AT)}

# Each Python worker holds all rules and terms.
MAX_ENTRIES = 1_000_000

# Host and path follow the first "://".
ADDRESS = r"://([^/?#]*)([^?#]*)"
JUDGEMENT = "struct<rule: string, verdict: string, terms: array<string>>"


class Rule(NamedTuple):
    """A verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Host of an address, its letters A to Z in lower case; empty for null and where no ``://`` stands."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path of an address without query and fragment; empty for null and where no ``://`` stands."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _longest_rule(host: str, path: str, rules: dict[str, list[Rule]], longest_host: int) -> Rule | None:
    """The rule of most characters that fits; the one for the longer host if two are as long."""
    best, start = None, host.find(".", len(host) - longest_host - 1) + 1 if len(host) > longest_host else 0
    while start < len(host):
        for rule in rules.get(host[start:], ()):
            if path.startswith(rule.path) and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                best = rule
        dot = host.find(".", start)
        start = dot + 1 if dot >= 0 else len(host)
    return best


def _terms_in(text: str, automaton: ahocorasick.Automaton) -> dict[str, int]:
    """Weight of every term that stands in ``text`` with no letter beside it."""
    found = {}
    for last, (term, weight) in automaton.iter(text):
        before, after = last - len(term), last + 1
        if not (before >= 0 and text[before].isalpha() or after < len(text) and text[after].isalpha()):
            found[term] = weight
    return found


def judge(url: Column, rules: Iterable[Rule] = (), vocabulary: dict[str, int] = VOCABULARY,
          block_at: int = BLOCK_AT) -> Column:
    """Judgement of an address: ``rule`` that decided (as host and path), ``verdict`` and the ``terms`` found.

    The longest fitting rule decides; without one, the address is blocked if its
    terms weigh ``block_at`` or more together. Addresses that are null, empty or
    without ``://`` are allowed. Rules name hosts in lower case. Rows are judged
    one by one, so repeated rows get the same result and no other column matters.
    """
    rules = list(rules)
    if len(rules) + len(vocabulary) > MAX_ENTRIES:
        raise ValueError(f"{len(rules)} rules and {len(vocabulary)} terms are more than {MAX_ENTRIES}")
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    longest_host = max(map(len, by_host), default=0)

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        for hosts, paths in batches:
            rows = []
            for host, path in zip(hosts, paths, strict=True):
                terms = _terms_in((host + path).lower(), automaton) if vocabulary else {}
                rule = _longest_rule(host, path, by_host, longest_host)
                verdict = rule.verdict if rule else BLOCK if sum(terms.values()) >= block_at else ALLOW
                rows.append((rule and rule.host + rule.path, verdict, sorted(terms)))
            yield pd.DataFrame(rows, columns=["rule", "verdict", "terms"])

    return F.pandas_udf(run, JUDGEMENT)(host_of(url), path_of(url))
