"""Extract the main text of web pages, using a suffix array to detect per-site boilerplate.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that
occur on several distinct pages. Blocks covered by these repeats are removed as the site's template,
and the article is extracted from the remaining runs of unique text.

Pages are parsed and shuffled once into shards of bounded size, which are processed in several
passes. Each shard only emits partial counts. Spark aggregates them by host between passes, and all
decisions use those totals, so results do not depend on how a host is sharded.
"""

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.article import CandidateBlocks, find_non_boilerplate_blocks
from tallyhouse.llm.batches import iter_text_slices
from tallyhouse.llm.html_blocks import FlatOutline, Outline, outline_of
from tallyhouse.llm.page_tokens import PageTokens
from tallyhouse.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Per-shard report: `amount` is the partial sum for a key, `least` the minimum host total to keep.
_REPORT_SCHEMA = (
    "shard bigint, host bigint, kind bigint, key bigint, detail bigint, amount double, "
    "least double, memo binary"
)
_MEMO, _PAGE, _TEMPLATE_TEXT, _STOCK_TEXT, _SLOT = range(5)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as a site's template.

    A repeat has at least ``min_tokens`` tokens: words, plus start and end markers for each block. A
    block is covered if at least ``min_cover`` of its tokens lie in repeats. Covered blocks are
    removed if the repeat occurs on at least ``min_pages`` distinct pages and ``min_share`` of those
    compared. Articles quote each other, so repeats within a page's own text must meet
    ``article_pages`` and ``article_share`` instead.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    min_pages: int = 2
    min_share: float = 0.3
    article_pages: int = 5
    article_share: float = 0.8

    def spreads(self, num_pages: int) -> tuple[float, float, float]:
        """Return the distinct-page thresholds for repeated, common and ubiquitous text."""
        min_common = max(self.min_pages, self.min_share * num_pages)
        return (
            self.min_pages,
            min_common,
            max(self.article_pages, self.article_share * num_pages),
        )


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_pages: int = 128,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Extract the article as ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Blocks have their character references decoded and their whitespace collapsed, and are joined
    by blank lines. ``n_blocks`` counts all visible blocks and ``n_template_blocks`` the repeated
    ones removed. Each host is hash-partitioned into shards of about ``shard_pages`` pages and
    ``shard_bytes`` bytes. These limits bound task memory and do not affect the result.

    Null or empty HTML yields empty text, and malformed or very long HTML is parsed in full. Pages
    with a null URL are treated as one host. Duplicate rows are preserved in the output; like all
    copies of an article they count as one page, so they keep their text. Other columns are ignored,
    and empty input returns no rows.
    """
    shards = _parse_and_shard_pages(pages, shard_pages, shard_bytes)

    def run_pass(
        step: Callable, aggregates: DataFrame, schema=_REPORT_SCHEMA
    ) -> DataFrame:
        cogrouped = shards.groupBy("shard").cogroup(aggregates.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, sums: step(_ShardProcessor(rule, rows, sums)), schema
        )

    articles = _deduplicate_articles(
        shards.groupBy("shard").applyInArrow(_list_pages, _REPORT_SCHEMA)
    )
    candidates = _find_template_candidates(
        run_pass(_ShardProcessor.find_repeats, articles), rule
    )
    repeat_counts = _sum_by_host(run_pass(_ShardProcessor.count_suspects, candidates))
    slot_counts = _sum_by_host(
        run_pass(_ShardProcessor.count_filled_slots, repeat_counts)
    )
    body_weights = _sum_by_host(run_pass(_ShardProcessor.weigh_bodies, slot_counts))
    schema = shards.selectExpr(
        "page_id",
        "url",
        "'' AS text",
        "0L AS n_blocks",
        "0L AS n_template_blocks",
        "copies",
    ).schema
    texts = run_pass(_ShardProcessor.extract, body_weights, schema.toNullable())
    return texts.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _parse_and_shard_pages(
    pages: DataFrame, shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Return distinct rows partitioned by ``shard``, with an ``outline`` and ``copies`` count."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    html = F.coalesce("html", F.lit(""))
    with_host = pages.select(
        "page_id", "url", html.alias("html"), F.xxhash64(host).alias("host")
    )
    load = F.greatest(
        F.count("*") / shard_pages, F.sum(F.octet_length("html")) / shard_bytes
    )
    large_hosts = (
        with_host.groupBy("host").agg(F.ceil(load).alias("shards")).filter("shards > 1")
    )
    shard = F.pmod(
        F.xxhash64("page_id", "url", "version"), F.coalesce("shards", F.lit(1))
    )
    # Materialize large_hosts so Spark knows its size and can broadcast it if it is small enough,
    # avoiding a second shuffle of the pages.
    sharded = (
        with_host.join(materialize(large_hosts, "large-hosts"), "host", "left")
        .withColumn("version", F.xxhash64("html"))
        .withColumn("shard", F.xxhash64("host", shard))
        .drop("shards")
    )
    schema = (
        sharded.drop("html").selectExpr("*", "0L AS identity", "X'' AS outline").schema
    )
    # Every pass reads all columns of this shuffle, so Spark can reuse the exchange.
    parsed = sharded.mapInArrow(_parse_pages, schema.toNullable()).repartition("shard")
    return parsed.groupBy(parsed.columns).agg(F.count("*").alias("copies"))


def _deduplicate_articles(reports: DataFrame) -> DataFrame:
    """Select one version of each article per host, and return one row per shard.

    ``counted`` lists the shard's selected versions, ``shared`` lists the articles with duplicates
    in other shards, and ``pages`` is the host's distinct page count.
    """
    article_window = Window.partitionBy("host", "key")
    is_first = F.row_number().over(article_window.orderBy("detail", "shard")) == 1
    list_cols = {
        "counted": F.when(is_first, F.col("detail")),
        "shared": F.when(F.count("*").over(article_window) > 1, F.col("key")),
    }
    return (
        reports.withColumns(list_cols)
        .groupBy("host", "shard")
        .agg(*(F.collect_list(name).alias(name) for name in list_cols))
        .withColumn("pages", F.sum(F.size("counted")).over(Window.partitionBy("host")))
    )


def _find_template_candidates(reports: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return, per shard, its host's candidate common ``texts`` and rotating-content ``slots``.

    Each candidate must occur on a minimum fraction of all pages, so the number of candidates
    scales with page size, not host size.
    """
    keys = ["host", "kind", "key", "least", "memo"]
    amount = F.sum("amount").alias("amount")
    list_cols = {
        name: F.collect_list(F.when(F.col("kind") == kind, F.col("key")))
        for name, kind in (("texts", _TEMPLATE_TEXT), ("slots", _SLOT))
    }
    return (
        reports.groupBy(*keys, "detail")
        .agg(amount)
        .filter((F.col("kind") != _SLOT) | (F.col("amount") >= rule.min_pages))
        .groupBy(keys)
        .agg(amount)
        .filter("amount >= least")
        .withColumns(
            {
                name: col.over(Window.partitionBy("host"))
                for name, col in list_cols.items()
            }
        )
        .filter(F.col("kind") == _MEMO)
        .select(F.col("key").alias("shard"), "memo", *list_cols)
    )


def _sum_by_host(reports: DataFrame) -> DataFrame:
    """Replace each report's ``amount`` with its host total, and drop totals below ``least``.

    Reports for a key with the same article in ``detail`` are counted once.
    """
    key_window = Window.partitionBy("host", "kind", "key")
    is_duplicate = F.lag("detail").over(key_window.orderBy("detail")) == F.nullif(
        "detail", F.lit(0)
    )
    return (
        reports.withColumn("amount", F.when(is_duplicate, 0).otherwise(F.col("amount")))
        .withColumn("amount", F.sum("amount").over(key_window))
        .filter("amount >= least")
        .select("shard", "kind", "key", "amount", "memo")
    )


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        binary_type = (
            pa.large_binary()
            if batch["html"].type == pa.large_string()
            else pa.binary()
        )
        for rows in iter_text_slices(batch["html"]):
            fingerprints, outlines = [], []
            for page in map(outline_of, batch["html"][rows].to_pylist()):
                fingerprints.append(_fingerprint_article(page))
                outlines.append(FlatOutline.of(page).pack())
            parsed = (
                batch[rows].drop_columns("html").append_column("identity", fingerprints)
            )
            yield parsed.append_column("outline", pa.array(outlines, binary_type))


def _fingerprint_article(page: Outline) -> int:
    """Return a content hash that is identical for duplicates of an article."""
    blocks = [page.blocks[index] for index in find_non_boilerplate_blocks(page)]
    article_blocks = [block for block in blocks if block.element.in_article]
    content = "\n".join(block.text for block in article_blocks or blocks)
    return int.from_bytes(xxhash.xxh3_64_digest(content.encode()), signed=True)


def _list_pages(rows: pa.Table) -> pa.Table:
    by_version = rows.select(["identity", "version"]).sort_by("version")
    fingerprints, first_idx = np.unique(
        by_version["identity"].to_numpy(), return_index=True
    )
    return _build_report(
        rows, _PAGE, fingerprints, detail=by_version["version"].to_numpy()[first_idx]
    )


def _build_report(
    rows: pa.Table,
    kind: int,
    keys: Sequence[int],
    amount: Sequence[float] | float = 0,
    min_total: float = 0,
    detail: Sequence[int] | int = 0,
    memo: bytes | None = None,
) -> pa.Table:
    ids = {name: rows[name][0].as_py() for name in ("shard", "host")}
    ids |= {"kind": kind, "key": keys, "detail": detail}
    make_column = partial(np.full, len(keys))
    return pa.table(
        {name: make_column(values, np.int64) for name, values in ids.items()}
        | {"amount": make_column(amount, float), "least": make_column(min_total, float)}
        | {"memo": pa.repeat(pa.scalar(memo, rows["outline"].type), len(keys))}
    )


@dataclass
class _ShardState:
    """Shard state carried between passes. Per-page lists are ordered by version."""

    pages: int
    counted: list[bool]
    shared: list[int]
    suspect_slots: list[int] = field(default_factory=list)
    covered: list[list[set[int]]] = field(default_factory=list)
    stocked: set[int] = field(default_factory=set)


class _ShardProcessor:
    """The passes over a shard's ``rows``, in order. Each takes the prior pass's ``aggregates``."""

    def __init__(self, rule: TemplateRule, rows: pa.Table, aggregates: pa.Table):
        self._rule = rule
        self._rows = rows
        self._told = aggregates
        versions, first_idx, self._page_of_row = np.unique(
            rows["version"].to_numpy(), return_index=True, return_inverse=True
        )
        self._pages = list(
            map(FlatOutline.unpack, rows["outline"].take(first_idx).to_pylist())
        )
        self._articles = rows["identity"].to_numpy()[first_idx]
        if "memo" in aggregates.column_names:
            self._memo = _ShardState(
                **pickle.loads(aggregates["memo"].drop_null()[0].as_py())
            )
        else:
            (articles,) = aggregates.to_pylist()
            counted = np.isin(versions, np.array(articles["counted"], np.int64))
            self._memo = _ShardState(
                articles["pages"], counted.tolist(), articles["shared"]
            )
        self._few, self._many, self._most = rule.spreads(self._memo.pages)

    def find_repeats(self) -> pa.Table:
        """Report frequent repeats from the suffix array, and anchors for detecting recurring slots.

        Local pruning never misses a common text: shards where it has under half the required share
        contribute under half the required page count, so the other shards report more than half.
        """
        tokens = self._tokens()
        half_share = min(self._rule.min_share, self._rule.article_share) / 2
        n_local = sum(self._memo.counted)
        n_total = self._memo.pages
        repeats = tokens.repeats(
            max(half_share * n_local, min(self._many, self._most) - (n_total - n_local))
        )
        slots, anchors = tokens.anchors()
        return self._reports(
            _build_report(self._rows, _TEMPLATE_TEXT, *repeats, half_share * n_total),
            _build_report(self._rows, _SLOT, slots, 1, self._most, anchors),
        )

    def count_suspects(self) -> pa.Table:
        """Count pages per candidate text, and distinct articles per text in a candidate slot."""
        tokens, state = self._tokens(), self._memo
        state.suspect_slots = self._told["slots"][0].as_py()
        text_counts = tokens.page_counts(
            tokens.among(self._told["texts"][0].values.to_numpy())
        )
        slot_mask = tokens.touching(state.suspect_slots)
        recurring, rare, articles = tokens.holders(slot_mask, self._articles, self._few)
        shared = np.where(
            np.isin(articles, np.array(state.shared, np.int64)), articles, 0
        )
        return self._reports(
            _build_report(
                self._rows, _TEMPLATE_TEXT, *text_counts, min(self._many, self._most)
            ),
            _build_report(self._rows, _STOCK_TEXT, recurring, self._few, self._few),
            _build_report(self._rows, _STOCK_TEXT, rare, 1, self._few, shared),
        )

    def count_filled_slots(self) -> pa.Table:
        """Record repeated, common and ubiquitous blocks, and count slots containing only repeats.

        These slots hold rotating content such as ads: no single text is common, but all recur.
        """
        tokens, state = self._tokens(), self._memo
        common = tokens.among(self._keys(_TEMPLATE_TEXT, self._many))
        ubiquitous = tokens.among(self._keys(_TEMPLATE_TEXT, self._most))
        rotating = tokens.among(self._keys(_STOCK_TEXT)) & tokens.touching(
            state.suspect_slots
        )
        state.covered = [
            tokens.covered_blocks(mask, self._rule.min_cover)
            for mask in (rotating | common, common, ubiquitous)
        ]
        covered_slots = compress(
            map(_find_covered_slots, self._pages, state.covered[0]), state.counted
        )
        return self._slot_reports(
            Counter(chain.from_iterable(covered_slots)), self._most
        )

    def weigh_bodies(self) -> pa.Table:
        """Sum the body text weights per slot after removing the template."""
        self._memo.stocked = set(self._keys(_SLOT).tolist())
        copies = np.bincount(self._page_of_row, self._rows["copies"].to_numpy())
        weights = Counter()
        for (page, _), count in zip(
            self._without_template(), copies.tolist(), strict=True
        ):
            weights.update(
                {slot: count * weight for slot, weight in page.bodies.items()}
            )
        return self._slot_reports(weights, 0)

    def extract(self) -> pa.Table:
        """Return each row with its article text and block counts."""
        body_weights = {row["key"]: row["amount"] for row in self._told.to_pylist()}
        candidates, template_counts = zip(*self._without_template(), strict=True)
        texts = ["\n\n".join(page.article(body_weights)) for page in candidates]
        use_large_types = self._rows["outline"].type == pa.large_binary()
        page_columns = {
            "text": pa.array(
                texts, pa.large_string() if use_large_types else pa.string()
            ),
            "n_blocks": pa.array([len(page.texts) for page in self._pages]),
            "n_template_blocks": pa.array(template_counts),
        }
        return pa.table(
            {name: self._rows[name] for name in ("page_id", "url")}
            | {
                name: values.take(self._page_of_row)
                for name, values in page_columns.items()
            }
            | {"copies": self._rows["copies"]}
        )

    def _without_template(self) -> Iterator[tuple[CandidateBlocks, int]]:
        """Yield each page's remaining candidate blocks and its number of template blocks."""
        page_coverage = zip(self._pages, *self._memo.covered, strict=True)
        for flat, repeated, common, ubiquitous in page_coverage:
            page = flat.outline()
            content_blocks = find_non_boilerplate_blocks(page)
            template, template_slots = set(ubiquitous), _find_covered_slots(
                flat, common
            )
            for index in repeated:
                element = page.blocks[index].element
                in_template = element.slot in template_slots and not element.in_article
                if element.tag != "h1" and (
                    in_template or element.slot in self._memo.stocked
                ):
                    template.add(index)
            # A page containing only repeats is a near-duplicate, so remove only ubiquitous blocks.
            if all(
                i in template or page.blocks[i].element.tag == "h1"
                for i in content_blocks
            ):
                template = ubiquitous
            remaining = [index for index in content_blocks if index not in template]
            yield CandidateBlocks(page, remaining, common), len(template)

    def _tokens(self) -> PageTokens:
        return PageTokens(
            self._pages, np.array(self._memo.counted), self._rule.min_tokens
        )

    def _keys(self, kind: int, min_total: float = 0) -> np.ndarray:
        kinds, keys, amounts = (
            self._told[name].to_numpy() for name in ("kind", "key", "amount")
        )
        return keys[(kinds == kind) & (amounts >= min_total)]

    def _slot_reports(self, amounts: Counter[int], min_total: float) -> pa.Table:
        return self._reports(
            _build_report(self._rows, _SLOT, [*amounts], [*amounts.values()], min_total)
        )

    def _reports(self, *reports: pa.Table) -> pa.Table:
        shard, state = self._rows["shard"][0].as_py(), pickle.dumps(vars(self._memo))
        return pa.concat_tables(
            [*reports, _build_report(self._rows, _MEMO, [shard], memo=state)]
        )


def _find_covered_slots(page: FlatOutline, covered: set[int]) -> set[int]:
    """Return the page's slots that contain only ``covered`` blocks."""
    return set(page.slots) - {
        slot for i, slot in enumerate(page.slots) if i not in covered
    }
