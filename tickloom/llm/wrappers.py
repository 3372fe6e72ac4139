"""Main-text extraction for web pages, using wrappers induced from all pages of the same host.

Induction aligns each page's tree with its host's wrapper and merges it in. Content that is constant
across pages is boilerplate. The article is the region with the most varying text, even on a page
whose own article is shorter than its notices. Variation alone cannot distinguish an article from
rotating ads or reader comments, so slots that the markup labels as such are also excluded.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import SLICE_BYTES, slice_batches, iter_tuples
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.html_tree import (
    GROUPING_TAGS,
    PROSE_TAGS,
    Slot,
    merge_into_wrapper,
    align_trees,
    parse_html,
    text_hash,
)
from tickloom.llm.partitioning import MAX_HOT_KEYS
from tickloom.operators.joins import fits_broadcast
from tickloom.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]*)"
_CONTAINER_TAGS = GROUPING_TAGS - {"section"} | {"table", "tr"}
_MAX_PARTIAL_WRAPPER_SLOTS = 2048
_SLOTS_PER_TASK = 100_000
_MERGE_SALT_BUCKETS = 32
_PAGES_PER_SHARD = 2000
_MAX_BROADCAST_BYTES = 32 << 20


def extract_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.lower(F.regexp_extract(text_or_empty(url), _HOST_PATTERN, 1))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a JSON wrapper per host from ``url`` and ``html``, returning ``host, pages, wrapper``.

    Each task pre-aggregates its pages into partial wrappers, and only those are shuffled and merged
    in a two-stage salted aggregation. A wrapper contains every slot shared by at least two pages of
    its host. Slots found on only one page are pruned, since they can be recovered from that page.
    """
    schema = "host string, pages long, wrapper string"
    pages_with_host = pages.select(
        extract_host("url").alias("host"), text_or_empty("html")
    ).filter("host != ''")
    partials = pages_with_host.mapInArrow(
        lambda batches: _to_record_batches(_build_partial_wrappers(batches)), schema
    )
    partials = materialize(
        partials.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    singleton_paths = (
        partials.mapInArrow(_count_paths, "piece long, path long, pages long")
        .groupBy("path")
        .agg(F.sum("pages").alias("pages"), F.min("piece").alias("piece"))
        .filter("pages = 1")
        .groupBy("piece")
        .agg(F.collect_list("path").alias("lone"))
    )
    wrappers = partials.join(singleton_paths.hint("merge"), "piece", "left").drop(
        "piece"
    )
    for salt in F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_SALT_BUCKETS)), F.lit(0):
        ordered = wrappers.repartition("host", salt).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = ordered.drop("pages").mapInArrow(
            lambda batches: _to_record_batches(_merged(batches)), schema
        )
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for every row, inducing ``wrappers`` from all rows if omitted.

    The text is the article's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Null or empty HTML, or a page without an article, yields an
    empty string. A page without a host or wrapper is scored using only its own content. Duplicate
    rows and null ids are preserved, and empty input produces no rows.
    """
    if wrappers is None:
        wrappers = materialize(induce_wrappers(pages), "wrappers")
    normalized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
        extract_host("url").alias("host"),
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrapper_cache: dict[str, Slot] = {}
        for batch in slice_batches(batches, "html"):
            texts = []
            for html, host, wrapper in iter_tuples(
                [batch.select(["html", "host", "wrapper"])]
            ):
                if wrapper and host not in wrapper_cache:
                    wrapper_cache = wrapper_cache if len(wrapper_cache) < 64 else {}
                    wrapper_cache[host] = Slot.from_lists(json.loads(wrapper))
                texts.append(extract_page_text(html, wrapper_cache.get(host)))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    return _join_wrappers(normalized_pages, wrappers).mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_page_text(html: str, wrapper: Slot | None = None) -> str:
    """Extract the article text from a single page."""
    return "\n".join(
        text for _, text in sorted(set(_Page(html, wrapper).article_blocks()))
    )


def _join_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Broadcast-join the wrappers if they fit; otherwise shuffle-join, sharding skewed hosts."""
    num_hosts, total_bytes = wrappers.agg(
        F.count("*"), F.sum(F.octet_length("wrapper"))
    ).first()
    if (
        fits_broadcast(pages.sparkSession, num_hosts)
        and (total_bytes or 0) <= _MAX_BROADCAST_BYTES
    ):
        return pages.join(F.broadcast(wrappers), "host", "left")

    skewed_hosts = F.broadcast(
        wrappers.filter(F.col("pages") > _PAGES_PER_SHARD)
        .orderBy(F.desc("pages"), "host")
        .limit(16 * MAX_HOT_KEYS)
        .select("host", F.ceil(F.col("pages") / _PAGES_PER_SHARD).alias("shards"))
    )
    num_shards = F.coalesce("shards", F.lit(1))
    sharded_pages = pages.join(skewed_hosts, "host", "left").withColumn(
        "shard", F.pmod(F.xxhash64("page_id", "url"), num_shards)
    )
    replicated_wrappers = wrappers.join(skewed_hosts, "host", "left").select(
        "host",
        "wrapper",
        F.explode(F.sequence(F.lit(0).cast("long"), num_shards - 1)).alias("shard"),
    )
    pages_without_host = pages.filter("host = ''").withColumn(
        "wrapper", F.lit(None).cast("string")
    )
    joined = sharded_pages.filter("host != ''").join(
        replicated_wrappers.hint("merge"), ["host", "shard"], "left"
    )
    return pages_without_host.unionByName(joined.drop("shard", "shards"))


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Slot]]:
    """Aggregate (host, HTML) rows into partial wrappers, flushing them when they grow too large."""
    partials, sizes, buffered_size = {}, {}, 0
    for host, html in iter_tuples(batches):
        tree = Slot.from_lists(parse_html(html).as_lists())
        if partials.setdefault(host, tree) is not tree:
            merge_into_wrapper(
                partials[host], tree, align_trees(partials[host], tree)[1]
            )
        buffered_size -= sizes.pop(host, 0)
        slots = list(partials[host].walk())
        if len(slots) > _MAX_PARTIAL_WRAPPER_SLOTS:
            yield host, partials.pop(host)
            continue
        sizes[host] = sum(max(len(slot.constant), 1) for slot in slots)
        buffered_size += sizes[host]
        if buffered_size > _SLOTS_PER_TASK:
            yield from partials.items()
            partials, sizes, buffered_size = {}, {}, 0
    yield from partials.items()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Slot]]:
    """Merge sorted (host, partial wrapper[, paths to prune]) rows into one wrapper per host."""
    for host, rows in groupby(
        iter_tuples(slice_batches(batches, "wrapper")), itemgetter(0)
    ):
        wrapper = None
        for _, partial_json, *singleton_paths in rows:
            tree = Slot.from_lists(json.loads(partial_json))
            if any(singleton_paths):
                _prune_slots(tree, host, set(*singleton_paths))
            if wrapper:
                merge_into_wrapper(wrapper, tree, align_trees(wrapper, tree)[1])
            wrapper = wrapper or tree
        yield host, wrapper


def _to_record_batches(
    wrappers: Iterable[tuple[str, Slot]],
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for host, tree in wrappers:
        wrapper = json.dumps(tree.as_lists(), separators=(",", ":"))
        rows.append({"host": host, "pages": tree.pages, "wrapper": wrapper})
        size += len(wrapper)
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _hash_slot_paths(tree: Slot, host: str) -> dict[Slot, int]:
    """Map each slot to a hash of the host and the slot's label path from the root."""
    paths = {tree: xxhash.xxh3_64_intdigest(host.encode()) >> 1}
    for slot in tree.walk():
        for child in slot.children:
            paths[child] = (
                xxhash.xxh3_64_intdigest(child.label.encode(), paths[slot]) >> 1
            )
    return paths


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "wrapper"):
        counts = [
            (partial_id, path, slot.pages)
            for host, wrapper, partial_id in iter_tuples(
                [batch.select(["host", "wrapper", "piece"])]
            )
            for slot, path in _hash_slot_paths(
                Slot.from_lists(json.loads(wrapper)), host
            ).items()
        ]
        yield pa.record_batch(dict(zip(("piece", "path", "pages"), zip(*counts))))


def _prune_slots(tree: Slot, host: str, excluded_paths: set[int]) -> None:
    paths = _hash_slot_paths(tree, host)
    for slot in paths:
        slot.children = [
            child for child in slot.children if paths[child] not in excluded_paths
        ]


class _Page:
    """A parsed page. ``known`` maps each slot to its aligned wrapper slot, or itself if unmatched."""

    def __init__(self, html: str, wrapper: Slot | None):
        self.root = parse_html(html)
        self.parent = {
            child: slot for slot in self.root.walk() for child in slot.children
        }
        self.known = {slot: slot for slot in self.parent} | {
            self.root: wrapper or self.root
        }
        pairs = align_trees(wrapper, self.root)[1] if wrapper else []
        for wrapper_slot, page_slot, child_pairs in pairs:
            self.known[page_slot] = wrapper_slot
            pairs.extend(child_pairs)
        # Count distinct articles rather than pages, so duplicates do not look like boilerplate.
        # Each layout keeps its articles in a different slot, so also consider this page's layout.
        site_root = self.known[self.root]
        most_varied = max(
            self.known.values(), key=lambda slot: (slot.distinct_texts(), slot.pages)
        )
        self.most_articles = max(slot.distinct_texts() for slot in site_root.walk())
        self.articles_per_page = max(
            self.most_articles / site_root.pages,
            most_varied.distinct_texts() / most_varied.pages,
        )

    def article_blocks(self) -> Iterator[tuple[int, str]]:
        path = [self._core()]
        while path[-1] is not self.root:
            path.append(self.parent[path[-1]])
        article_slots = (
            slot for slot in path if slot.tag == "article" and not self._repeats(slot)
        )
        region = next(article_slots, None) or next(
            slot for slot in path if not self._is_part(slot)
        )
        yield from self._content(region, path)
        for slot in self._headline(region):
            yield from self._content(slot, path)

    def _core(self) -> Slot:
        """Return the first high-scoring slot around or after the title, else the top-scoring one."""
        scores = {slot: self._score(slot) for slot in self._outside_chrome(self.root)}
        best = max(scores, key=scores.get)
        slots = list(self.root.walk())
        titles = [
            slot for slot in slots if slot.tag == "h1" and self._varying(slot) > 1
        ]
        if not titles:
            return best
        container = self.parent[titles[0]]
        containers = (
            [container, self.parent[container]]
            if container.tag == "header"
            else [container]
        )
        following = (slot for slot in slots[slots.index(titles[0]) :] if slot.children)
        candidates = (
            slot
            for slot in [*containers, *following]
            if 4 * scores.get(slot, 0) > scores[best]
        )
        return next(
            (slot for slot in candidates if not self._surrounds(slot, best)), best
        )

    def _surrounds(self, outer: Slot, inner: Slot) -> bool:
        return outer is not inner and inner in outer.walk()

    def _outside_chrome(self, slot: Slot) -> Iterator[Slot]:
        yield slot
        for child in slot.children:
            if not child.chrome or self._wraps_page(child):
                yield from self._outside_chrome(child)

    def _wraps_page(self, slot: Slot) -> bool:
        """Check whether a form or misleadingly named element has the title and most of the text."""
        has_title = any(node.tag in ("h1", "main") for node in slot.walk())
        return (
            has_title
            and slot.tag != "header"
            and 2 * self._all(slot) > self._all(self.root)
        )

    def _varying(self, slot: Slot) -> float:
        """Return the slot's own non-link characters per page, discounted for repeated text."""
        stats = self.known[slot]
        distinct_ratio = max(stats.distinct_texts() - 0.99, 0) / (stats.pages - 0.99)
        return max(stats.chars - stats.link_chars, 0) / stats.pages * distinct_ratio

    def _all(self, slot: Slot) -> float:
        return sum(map(self._varying, slot.walk()))

    def _score(self, slot: Slot) -> float:
        """Score a slot by the varying text in its paragraphs, giving prose tags double weight.

        Slots with many instances per page, such as comments, are penalized.
        """
        stats = self.known[slot]
        score = self._varying(slot)
        for child in filter(self._is_paragraph, slot.children):
            score += self._all(child) * (2 if child.tag in PROSE_TAGS else 1)
        return score * (stats.pages / stats.instances) ** 0.75

    def _is_paragraph(self, slot: Slot) -> bool:
        if slot.chrome or (slot.tag in PROSE_TAGS and not slot.children):
            return not slot.chrome
        num_blocks = sum(self.known[node].block_count for node in slot.walk())
        is_plain = not any(node.chrome or node.tag == "article" for node in slot.walk())
        return is_plain and num_blocks <= self.known[slot].instances

    def _repeats(self, slot: Slot) -> bool:
        return self.known[slot].instances > 1.2 * self.known[slot].pages

    def _is_part(self, slot: Slot) -> bool:
        """Check whether a slot is a list, table or section rather than the whole article."""
        return self._repeats(slot) or slot.tag in _CONTAINER_TAGS

    def _headline(self, region: Slot) -> list[Slot]:
        """Return the title and lead, which may be in a header or just outside the article body."""
        parent = self.parent.get(region, region)
        nearby = list(region.walk()) + (
            [] if parent is self.root else list(parent.walk())
        )
        varying = [
            slot for slot in self.root.walk() if self.known[slot].distinct_texts() > 1
        ]
        title = next(
            (slot for slot in nearby + parent.children + varying if slot.tag == "h1"),
            None,
        )
        if title in parent.children and region in parent.children:
            siblings = parent.children[
                parent.children.index(title) : parent.children.index(region)
            ]
            return [slot for slot in siblings if slot.tag in PROSE_TAGS]
        return [title] if title else []

    def _content(self, slot: Slot, path: list[Slot]) -> Iterator[tuple[int, str]]:
        """Yield a subtree's text blocks, skipping boilerplate, link lists and comment threads."""
        stats = self.known[slot]
        is_prose = slot.tag in PROSE_TAGS or slot.tag in ("td", "th")
        if slot not in path and (
            slot.chrome or (not is_prose and self._is_aside(slot))
        ):
            return
        num_articles = min(stats.pages * self.articles_per_page, self.most_articles)
        if is_prose or slot in path or 4 * stats.distinct_texts() > num_articles:
            is_bare_prose = is_prose and slot.label == f"{slot.tag} "
            boilerplate = (
                stats.constant if num_articles >= (4 if is_bare_prose else 2) else ()
            )
            yield from (
                b
                for b in slot.blocks
                if not boilerplate or text_hash(b[1]) not in boilerplate
            )
        for child in slot.children:
            yield from self._content(child, path)

    def _is_aside(self, slot: Slot) -> bool:
        subtree_stats = [self.known[node] for node in slot.walk()]
        is_link_list = sum(s.link_chars for s in subtree_stats) > 0.7 * sum(
            s.chars for s in subtree_stats
        )
        is_thread = slot.tag in ("div", "article") and self._repeats(slot)
        has_heading = any(child.tag in ("h2", "h3") for child in slot.children)
        return is_link_list or (
            is_thread and not has_heading and not self._is_paragraph(slot)
        )
