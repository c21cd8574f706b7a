"""Naive reference implementations of logic that SQL cannot express: XML parsing, graph scores and similarity search."""

import hashlib
import re
from collections import defaultdict
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from fractions import Fraction
from itertools import combinations
from xml.etree import ElementTree

import numpy as np

from tests.support import table_rows


def parse_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?",
        text or "",
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def distinct_rows(data_dir, table):
    return list(
        {tuple(row.values()): row for row in table_rows(data_dir, table)}.values()
    )


def parse_xml_root(body):
    try:
        return ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None


def parse_publication_date(published, fetched_at):
    if not published:
        return "defaulted", fetched_at.isoformat(timespec="microseconds")
    try:
        return "parsed", parsedate_to_datetime(published).isoformat()
    except ValueError:
        return "kept", published


def feed_entries(data_dir):
    """Yield every item of every RSS document, with all columns that the queries derive from it."""
    feed_names = {
        feed["feed_id"]: feed["feed_name"] for feed in table_rows(data_dir, "feeds")
    }
    for fetch in distinct_rows(data_dir, "feed_fetches"):
        root = parse_xml_root(fetch["body"])
        if root is None or root.tag != "rss":
            continue
        for pos, item in enumerate(root.iterfind("channel/item"), 1):
            fields = defaultdict(
                str, {child.tag: (child.text or "").strip(" \t\r\n") for child in item}
            )
            url = fields["link"] or fields["url"]
            outcome, published_at = parse_publication_date(
                fields["pubDate"], fetch["fetched_at"]
            )
            yield fetch | {
                "pos": pos,
                "url": url,
                "title": fields["title"],
                "summary": fields["description"],
                "published": fields["pubDate"],
                "outcome": outcome,
                "published_at": published_at,
                "published_ts": parse_time(published_at),
                "source": feed_names.get(fetch["feed_id"]),
                "rss_source": "rss",
                "msg_key": hashlib.md5(url.encode()).hexdigest()[:8],
            }


def first_seen_rss_entries(data_dir):
    first_by_url = {}
    for entry in sorted(
        feed_entries(data_dir),
        key=lambda row: (row["fetched_at"], row["fetch_id"], row["pos"]),
    ):
        if entry["url"] and entry["source"] is not None:
            first_by_url.setdefault(entry["url"], entry)
    return list(first_by_url.values())


def select_columns(rows, columns):
    return [{name: row[name] for name in columns.split()} for row in rows]


def pagerank(weights, damping=0.85):
    """Solve the PageRank equation directly for edges given as ``{(src, dst): weight}``."""
    index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    transition = np.zeros((len(index), len(index)))
    for (src, dst), weight in weights.items():
        transition[index[dst], index[src]] = weight
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transition,
        np.full(len(index), (1 - damping) / len(index)),
    )
    return dict(zip(index, scores.tolist()))


def similar_pairs(sets, threshold):
    """Return ``{(a, b): Jaccard similarity}`` for the similar pairs in ``sets``, found by brute force."""
    pairs = {}
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        if overlap >= 3 and Fraction(overlap, len(sets[a] | sets[b])) >= threshold:
            pairs[a, b] = overlap / len(sets[a] | sets[b])
    return pairs


def neighbour_lists(pairs):
    """Map each key in a ``similar_pairs`` result to its ``(neighbour, similarity)`` list, most similar first."""
    adjacency = defaultdict(list)
    for (a, b), similarity in pairs.items():
        adjacency[a].append((b, similarity))
        adjacency[b].append((a, similarity))
    return {
        key: sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        for key, neighbours in adjacency.items()
    }


def components(edges):
    """Return the connected components of an edge list as a set of frozensets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(rows, member_col, label_col):
    """Group ``member_col`` values by ``label_col`` and return the groups as a set of frozensets."""
    groups = defaultdict(set)
    for row in rows:
        groups[row[label_col]].add(row[member_col])
    return set(map(frozenset, groups.values()))
