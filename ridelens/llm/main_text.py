"""Extract the main text of web pages using per-host wrapper induction.

A host's distinct stories (groups of duplicate pages) are hash-partitioned into cohorts of bounded
size. Each cohort induces its own wrapper, so duplicates never displace the distinct pages needed
for alignment. A cohort with many duplicates is split into partitions, and one sample page per story
is replicated to each of them. Every page is therefore aligned, and no skewed host or story can
overload a task. Identical rows go to the same partition, where they are counted instead of stored.

Menus, ads and comments also vary between pages, so the article is assumed to be in the variable
slot with the most text across the whole cohort. This also works on pages where the article is
shorter than the surrounding boilerplate.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from statistics import fmean

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)

from ridelens.llm.blocks import BLOCK_BYTES, block_slices, map_blocks
from ridelens.llm.corpus import clean_text
from ridelens.llm.dom import FLOW_TAGS, HEADINGS, TEXT, Node, Page
from ridelens.llm.wrappers import Slot, Wrapper, extract_story_key, story_of
from ridelens.operators.combine import union_by_name
from ridelens.operators.skew import salted_lookup_join
from ridelens.session import checkpoint_dataframe
from ridelens.sizing import broadcast_if_small

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_LOOKUP_ROW_BYTES = 24
_LINK_DENSITY_THRESHOLD = 0.6
_HEADLINE_BONUS = 3
_ARTICLE_TAGS = ("h2", "h3", "pre", "table", "figure")


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Null or empty ``html`` yields empty text. Duplicate rows are preserved.
    A page without a host gets its own wrapper. No other columns are read or returned.

    Each cohort has at most roughly ``cohort_pages`` distinct stories, regardless of duplicates.
    Identical HTML on the same host yields identical text. ``pages`` is scanned several times, so
    pass a materialized table.

    If ``trust_markup`` is set, elements whose tag, role or class marks them as navigation, ads,
    forms or comments are excluded, even when they are variable content inside the article.
    """
    host = regexp_extract(lower(clean_text("url")), _HOST, 1)
    keyed_pages = pages.select(
        "page_id",
        col("url").cast("string"),
        clean_text("html").alias("html"),
        xxhash64(host).alias("host"),
        (host != "").alias("has_host"),
    ).withColumn("digest", xxhash64("host", "html"))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts, interned_html = Counter(), {}
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("page_id", "url", "html", "is_lent")
            )
            for page_id, url, page, is_replica in zip(*columns):
                page = interned_html.setdefault(page, page)
                if not is_replica:
                    row_counts[page_id, url, page] += 1
        if not row_counts:
            return
        page_ids, urls, html = zip(*row_counts)
        distinct_html = sorted(interned_html)
        page_groups = (
            [distinct_html]
            if batch["has_host"][0].as_py()
            else [[page] for page in distinct_html]
        )
        texts = (
            text
            for group in page_groups
            for text in extract_host_texts(group, trust_markup)
        )
        text_by_html = dict(zip(distinct_html, texts))
        schema = pa.schema(
            [batch.field("page_id"), batch.field("url"), ("text", batch["url"].type)]
        )
        row_texts = [text_by_html[page] for page in html]
        counts = list(row_counts.values())
        for block in block_slices(np.array(list(map(len, row_texts)))):
            extracted = pa.record_batch(
                [page_ids[block], urls[block], row_texts[block]], schema=schema
            )
            yield from _repeat_rows(extracted, counts[block])

    return (
        _partition_pages(keyed_pages, cohort_pages)
        # Group by a single struct so that Spark cannot reuse a partitioning on cohort alone.
        .withColumn("group", struct("cohort", "part"))
        .drop("host", "digest", "cohort", "part")
        .groupBy("group")
        .applyInArrow(
            extract_partition,
            f"page_id {keyed_pages.dtypes[0][1]}, url string, text string",
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def extract_host_texts(
    html_pages: Sequence[str], trust_markup: bool = True
) -> list[str]:
    """Extract the main text of each page from a single host, weighting all stories equally."""
    pages = [Page(html) for html in html_pages]
    wrapper = Wrapper(page for page in pages if page.texts)
    extractors = [_PageExtractor(page, wrapper, trust_markup) for page in pages]
    weights_by_slot = defaultdict(lambda: defaultdict(list))
    for story, extractor in zip(map(story_of, pages), extractors):
        for slot, weight in extractor.weights.items():
            weights_by_slot[slot][story].append(weight)
    mean_weights = {
        slot: sum(map(fmean, by_story.values())) / max(len(by_story), slot.pages)
        for slot, by_story in weights_by_slot.items()
    }
    return [
        " ".join(text.text for text in extractor.article(mean_weights))
        for extractor in extractors
    ]


def _partition_pages(keyed_pages: DataFrame, target_size: int) -> DataFrame:
    """Assign each row a ``cohort`` and ``part``, and append the replicated sample pages.

    Story versions within a cohort are partitioned by HTML digest. HTML that occurs in more than
    ``target_size`` rows gets dedicated partitions, which all contain the same pages and so yield
    the same text. Story hashes are computed twice, for counting and for partitioning, to avoid
    materializing the pages in between.
    """
    skewed_pages = keyed_pages.join(
        _find_skewed_keys(keyed_pages, "host", F.count("*") / target_size, "parts"),
        "host",
        "left_semi",
    )
    versions = skewed_pages.groupBy(
        "host", "digest", _story_hash(col("html")).alias("story")
    ).count()
    versions = checkpoint_dataframe(versions)
    cohort_counts = _find_skewed_keys(
        versions, "host", count_distinct("story") / target_size, "cohorts"
    )
    cohort = xxhash64("host", _hash_salt("cohorts", "story"))
    versions = versions.join(cohort_counts, "host", "left").withColumn("cohort", cohort)
    stories = versions.groupBy("cohort", "story").agg(
        F.min("digest").alias("digest"), (F.count("*") - 1).alias("further_versions")
    )
    skewed_cohorts = _find_skewed_keys(
        stories, "cohort", F.sum("further_versions") / target_size, "shares"
    )
    skewed_digests = _find_skewed_keys(
        versions, "digest", F.sum("count") / target_size, "own_parts"
    )

    story = _story_hash(when(col("cohorts").isNull(), "").otherwise(col("html")))
    dedicated_partition = xxhash64("digest", _hash_salt("own_parts", "page_id", "url"))
    partition = when(
        col("own_parts").isNull(), _hash_salt("shares", "digest")
    ).otherwise(dedicated_partition)
    partitioned_pages = (
        keyed_pages.join(cohort_counts, "host", "left")
        .withColumn("story", story)
        .withColumn("cohort", cohort)
        .join(skewed_cohorts, "cohort", "left")
        .join(skewed_digests, "digest", "left")
        .select(
            *keyed_pages.columns,
            "cohort",
            partition.alias("part"),
            lit(False).alias("is_lent"),
        )
    )
    dedicated_partitions = (
        versions.join(skewed_digests, "digest")
        .withColumn("number", _explode_salts("own_parts"))
        .select("cohort", xxhash64("digest", "number").alias("part"))
    )
    partitions = dedicated_partitions.union(
        skewed_cohorts.select("cohort", _explode_salts("shares"))
    )
    return union_by_name(
        partitioned_pages, _replicate_story_samples(keyed_pages, stories, partitions)
    )


def _replicate_story_samples(
    keyed_pages: DataFrame, stories: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Replicate one sample page per story to each of its cohort's ``partitions``."""
    sample_digests = _broadcast_lookup(
        stories.join(partitions, "cohort", "left_semi").select("cohort", "digest")
    )
    sample_pages = (
        keyed_pages.drop("page_id", "url")
        .join(sample_digests, "digest")
        .dropDuplicates(["digest"])
    )
    return salted_lookup_join(partitions, sample_pages, "cohort", "part").withColumn(
        "is_lent", lit(True)
    )


def _find_skewed_keys(
    df: DataFrame, key: str, load: Column, output_col: str
) -> DataFrame:
    """Return keys whose ``load`` needs multiple tasks, with the task count in ``output_col``."""
    return _broadcast_lookup(
        df.groupBy(key).agg(ceil(load).alias(output_col)).filter(col(output_col) > 1)
    )


def _broadcast_lookup(df: DataFrame) -> DataFrame:
    df = checkpoint_dataframe(df)
    return broadcast_if_small(df, df.count() * _LOOKUP_ROW_BYTES)


def _hash_salt(num_salts_col: str, *hash_cols: str) -> Column:
    return pmod(xxhash64(*hash_cols), coalesce(num_salts_col, lit(1)))


def _explode_salts(num_salts_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(num_salts_col) - 1))


def _story_hash(html: Column) -> Column:
    """Hash the story key, so that pages a wrapper treats as duplicates get the same value."""

    def hash_stories(block: pa.StringArray) -> pa.Array:
        encoded = block.dictionary_encode()
        story_keys = (
            ascii(extract_story_key(page)) for page in encoded.dictionary.to_pylist()
        )
        digests = pa.array(
            [xxhash.xxh64_intdigest(s.encode()) for s in story_keys], pa.uint64()
        )
        return digests.view(pa.int64()).take(encoded.indices)

    return map_blocks(html, hash_stories, "long")


def _repeat_rows(
    batch: pa.RecordBatch, counts: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    """Repeat each row according to ``counts``, yielding extra copies in size-bounded batches."""
    yield batch
    for row, count in enumerate(counts):
        if count > 1:
            rows_per_batch = max(1, BLOCK_BYTES // batch.slice(row, 1).nbytes)
            for emitted in range(1, count, rows_per_batch):
                yield batch.take([row] * min(rows_per_batch, count - emitted))


class _PageExtractor:
    """Applies a wrapper to one page. A text node's *box* is its nearest layout container."""

    def __init__(self, page: Page, wrapper: Wrapper, trust_markup: bool) -> None:
        self._page, self._wrapper = page, wrapper
        self._paths = {text: list(text.ancestors()) for text in page.texts}
        self._boxes = {
            text: next(filter(self._is_box, path)) for text, path in self._paths.items()
        }
        boilerplate = self._furniture() if trust_markup else set()
        self._texts = [
            text for text in page.texts if boilerplate.isdisjoint(self._paths[text])
        ]
        self._varying = [text for text in self._texts if not wrapper.is_template(text)]
        self.weights = self._weigh(self._varying or self._texts)

    def article(self, mean_weights: Mapping[Slot, float]) -> list[Node]:
        """Return the top-weighted slot's text nodes, plus the headline and nested content."""
        if not self.weights:
            return []
        best_slot = max(self.weights, key=mean_weights.get)
        body = [
            text
            for text in self._texts
            if self._wrapper.slot_of[self._boxes[text]] is best_slot
        ]
        body_ancestors = {node for text in body for node in self._paths[text]}
        selected = (
            self._own(body) | self._nested(body) | self._lead_in(body, body_ancestors)
        )
        selected -= self._link_lists(selected, body_ancestors) | self._comments(
            body, body_ancestors
        )
        return [text for text in self._page.texts if text in selected]

    def _own(self, body: list[Node]) -> set[Node]:
        """Remove template text from the body. Unstyled paragraphs are dropped only if constant."""
        slot_of = self._wrapper.slot_of
        variable_slots = {slot_of[text] for text in self._varying or body}
        paragraphs = (
            text
            for text in body
            if slot_of[text] in variable_slots or not text.parent.style
        )
        return {text for text in paragraphs if not self._wrapper.is_constant(text)}

    def _nested(self, body: list[Node]) -> set[Node]:
        """Return variable text nodes inside the body's boxes or their enclosing ``<article>``."""
        paths = self._paths
        regions = {
            next((n for n in paths[t] if n.tag == "article"), self._boxes[t])
            for t in body
        }
        return {text for text in self._varying if not regions.isdisjoint(paths[text])}

    def _lead_in(self, body: list[Node], body_ancestors: set[Node]) -> set[Node]:
        """Return the headline and variable text up to the body's end, skipping separate boxes."""
        texts = self._page.texts
        first = texts.index(body[0])
        last = texts.index(body[-1])
        headline = list(filter(self._is_headline, texts[: first + 1]))[-1:]
        boxes = body_ancestors | {self._boxes[text] for text in headline}
        candidates = set(texts[texts.index(headline[0]) if headline else first : last])
        return {
            *headline,
            *(t for t in self._varying if t in candidates and self._boxes[t] in boxes),
        }

    def _is_box(self, node: Node) -> bool:
        """Check for a layout container. Repeating text-only elements count as paragraphs."""
        has_only_text = len(node.children) == 1 and node.children[0].tag == TEXT
        return node.tag not in FLOW_TAGS and not (
            has_only_text and self._wrapper.slot_of[node].repeats
        )

    def _furniture(self) -> set[Node]:
        """Return boilerplate elements, except any with a headline and most of the page's text."""
        sizes, headline_ancestors = Counter(), set()
        for text, path in self._paths.items():
            for node in path:
                if node.is_furniture and text.parent.tag == "h1":
                    headline_ancestors.add(node)
                elif node.is_furniture:
                    sizes[node] += len(text.text) - text.link_chars
        half_page_chars = (
            sum(len(text.text) - text.link_chars for text in self._paths) / 2
        )
        return {*sizes, *headline_ancestors} - {
            node for node in headline_ancestors if sizes[node] > half_page_chars
        }

    def _weigh(self, texts: list[Node]) -> dict[Slot, float]:
        """Weight slots by non-link text length, penalizing many small boxes such as comments."""
        chars = Counter()
        boxes = defaultdict(set)
        boosted_slots = set()
        after_headline = False
        for text in texts:
            slot = self._wrapper.slot_of[self._boxes[text]]
            chars[slot] += len(text.text) - text.link_chars
            boxes[slot].add(self._boxes[text])
            if after_headline:
                boosted_slots.add(slot)
            after_headline = text.parent.tag == "h1"
        return {
            slot: size
            / len(boxes[slot]) ** 0.5
            * (_HEADLINE_BONUS if slot in boosted_slots else 1)
            for slot, size in chars.items()
            if size
        }

    def _is_headline(self, text: Node) -> bool:
        if text.parent.tag != "h1" or self._wrapper.is_template(text):
            return False
        in_article = any(node.tag in ("article", "main") for node in self._paths[text])
        return in_article or self._wrapper.root.pages > 1 or text in self._texts

    def _link_lists(self, selected: set[Node], body_ancestors: set[Node]) -> set[Node]:
        """Return text nodes in the article's lists or sidebars that have a high link density."""
        texts_by_container = defaultdict(list)
        for text in selected:
            containers = [
                n
                for n in self._paths[text]
                if n.tag in ("ul", "ol") or n not in body_ancestors
            ]
            if (
                containers
                and containers[-1].tag not in ("p", *HEADINGS)
                and text.parent.tag != "h1"
            ):
                texts_by_container[containers[-1]].append(text)
        return {
            text
            for group in texts_by_container.values()
            if sum(t.link_chars for t in group)
            > _LINK_DENSITY_THRESHOLD * sum(len(t.text) for t in group)
            for text in group
        }

    def _comments(self, body: list[Node], body_ancestors: set[Node]) -> set[Node]:
        """Return text nodes in repeated records after the last paragraph.

        Records with subheadings, code blocks, tables or figures are treated as article content.
        """
        slot_of = self._wrapper.slot_of
        texts = self._page.texts

        def is_record(node: Node) -> bool:
            if node in body_ancestors or node.tag not in ("div", "article"):
                return False
            if any(slot.label[0] in _ARTICLE_TAGS for slot in slot_of[node].children):
                return False
            sibling_slots = slot_of[node.parent].children
            return any(
                slot.repeats and slot.label == (node.tag, node.style)
                for slot in sibling_slots
            )

        trailing = texts[texts.index(body[-1]) :]
        return {text for text in trailing if any(map(is_record, self._paths[text]))}
