"""Mix overlapping sources to target weights while minimizing document repetition.

A document may belong to several sources, and each copy of it is attributed to one of them. Token counts are
aggregated by membership pattern, the set of a document's sources. A minimum-cost flow over that small table
allocates tokens from patterns to the source targets. Each pattern's documents are then ordered by a seeded hash,
and each source is assigned a contiguous range of them per epoch. The plan stores only these hash ranges, so
applying it does not shuffle any text.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Mapping, Reversible, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimloom.errors import InputError
from claimloom.llm.text import word_count
from claimloom.operators.ordered import with_running_totals
from claimloom.session import checkpoint
from claimloom.sources.constants import create_literal_df

# None represents documents that have no source.
SourceName = str | None
MembershipPattern = tuple[SourceName, ...]
Arc = tuple[MembershipPattern, SourceName]
Weights = Mapping[SourceName, float]

# Number of times the marginal cost of a pattern's tokens increases per epoch.
_COST_STEPS_PER_EPOCH = 8


def _source_sort_key(name: SourceName) -> tuple[bool, str]:
    return name is None, name or ""


def round_robin_weights(*weights: float) -> Callable[[Sequence[SourceName]], Weights]:
    """Return a function that assigns the given weights to sources in round-robin order."""
    return lambda names: dict(zip(names, cycle(weights)))


def allocate_capped_targets(
    limits: Weights, weights: Weights, total: float
) -> dict[SourceName, float]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess."""
    targets = dict.fromkeys(limits, 0.0)
    active_sources = sorted(
        (name for name in limits if weights.get(name, 0) > 0),
        key=lambda n: limits[n] / weights[n],
    )
    remaining_weight = sum(weights[name] for name in active_sources)
    for name in active_sources:
        targets[name] = float(
            min(limits[name], total * weights[name] / remaining_weight)
        )
        total = total - targets[name]
        remaining_weight = remaining_weight - weights[name]
    return targets


class _FlowNetwork:
    """Residual network that tracks the ``tokens`` allocated from each pattern to each source, up to its quota."""

    def __init__(self, quotas: Mapping[SourceName, int]):
        self.tokens: Counter[Arc] = Counter()
        self._wanting = +Counter(quotas)
        # For each pair of sources, the patterns whose flow can be rerouted from the first to the second. This
        # index lets a search visit only sources, regardless of the number of patterns.
        self._movable: dict[
            SourceName, dict[SourceName, dict[MembershipPattern, None]]
        ] = defaultdict(dict)
        self._closed: set[SourceName] = set()

    def _change(self, arc: Arc, delta: int) -> None:
        pattern, name = arc
        movable = self._movable[name]
        previous_flow = self.tokens[arc]
        self.tokens[arc] += delta
        if not previous_flow:
            for other in pattern:
                movable.setdefault(other, {})[pattern] = None
        elif not self.tokens[arc]:
            for other in pattern:
                del movable[other][pattern]
                if not movable[other]:
                    del movable[other]

    def _walks(
        self, start: MembershipPattern
    ) -> Iterator[tuple[list[Arc], Mapping[SourceName, Reversible[MembershipPattern]]]]:
        """Yield the shortest path from ``start`` to each open source, with its neighbours, in breadth-first order.

        Exhausting the iterator marks all visited sources as closed.
        """
        visited = set()
        queue = deque([([], dict.fromkeys(start, (start,)))])
        yield queue[0]
        while queue:
            path, neighbours = queue.popleft()
            for name, patterns in neighbours.items():
                if name not in visited and name not in self._closed:
                    visited.add(name)
                    queue.append(
                        ([*path, (next(reversed(patterns)), name)], self._movable[name])
                    )
                    yield queue[-1]
        self._closed |= visited

    def path_from(self, start: MembershipPattern) -> list[Arc]:
        """Find an augmenting path from ``start`` to a source with unmet quota.

        Each arc frees up tokens of the next arc's pattern. If no path exists, the result is empty; the visited
        sources are saturated and are skipped in later searches.
        """
        for path, neighbours in self._walks(start):
            if unfilled_sources := neighbours.keys() & self._wanting.keys():
                destination = min(unfilled_sources, key=_source_sort_key)
                return [*path, (next(reversed(neighbours[destination])), destination)]
        return []

    def push(self, path: Sequence[Arc], max_tokens: int) -> int:
        """Push up to ``max_tokens`` tokens along an augmenting path and return the amount pushed."""
        reverse_arcs = [(pattern, name) for (_, name), (pattern, _) in pairwise(path)]
        _, destination = path[-1]
        amount = min(
            max_tokens,
            self._wanting[destination],
            *(self.tokens[arc] for arc in reverse_arcs),
        )
        for arc in path:
            self._change(arc, amount)
        for arc in reverse_arcs:
            self._change(arc, -amount)
        self._wanting[destination] -= amount
        if not self._wanting[destination]:
            del self._wanting[destination]
        return amount


def solve_token_flows(
    supply: Mapping[MembershipPattern, int],
    quotas: Mapping[SourceName, int],
    max_epochs: int,
) -> dict[Arc, int]:
    """Allocate each pattern's tokens to its sources by solving a minimum-cost maximum-flow problem.

    A pattern's cost is a piecewise-linear approximation of the square of its epochs, so tokens get more expensive
    the more it is used. The solver uses successive shortest paths. Only arcs leaving a pattern have a cost, so any
    path that starts from the cheapest step with remaining capacity is a shortest path.
    """
    network, used = _FlowNetwork(quotas), Counter()
    for step in range(1, max_epochs * _COST_STEPS_PER_EPOCH + 1):
        for start, tokens in supply.items():
            capacity = tokens * step // _COST_STEPS_PER_EPOCH
            while used[start] < capacity and (path := network.path_from(start)):
                used[start] += network.push(path, capacity - used[start])
    arcs = ((pattern, name) for pattern in supply for name in pattern)
    return {arc: network.tokens[arc] for arc in arcs if network.tokens[arc]}


def _iter_token_ranges(
    supply: Mapping[MembershipPattern, int], flows: Mapping[Arc, int]
) -> Iterator[dict]:
    """Split each flow into token ranges ``[start, end)`` that each lie within one epoch of its pattern."""
    used = Counter()
    for (pattern, name), tokens in flows.items():
        while tokens:
            epoch, start = divmod(used[pattern], supply[pattern])
            length = min(tokens, supply[pattern] - start)
            yield {
                "pattern": pattern,
                "source": name,
                "epoch": epoch,
                "start": start,
                "end": start + length,
            }
            used[pattern] += length
            tokens -= length


def _with_pattern_and_rank(
    docs: DataFrame, sources: str, seed: int, *extra_cols: Column
) -> DataFrame:
    """Select each row's membership ``pattern``, its seeded hash ``rank`` and ``extra_cols``."""
    is_array = isinstance(docs.schema[sources].dataType, ArrayType)
    names = (F.col(sources) if is_array else F.array(sources)).cast("array<string>")
    pattern = F.when(
        F.size(names) > 0, F.array_sort(F.array_distinct(names))
    ).otherwise(F.array(F.lit(None)))
    rank = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return docs.select(pattern.alias("pattern"), rank.alias("rank"), *extra_cols)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each source's size and target in tokens, and the document ranges that meet the targets."""

    sizes: Mapping[SourceName, int]
    targets: Mapping[SourceName, float]
    ranges: DataFrame
    sources: str
    seed: int

    def summary(self) -> DataFrame:
        """Return one row per ``source`` with its ``source_size`` and ``target``."""
        rows = (
            {
                "source": name,
                "source_size": self.sizes[name],
                "target": self.targets[name],
            }
            for name in self.sizes
        )
        return create_literal_df(
            self.ranges.sparkSession,
            rows,
            "source string, source_size long, target double",
        )

    def _drawn(self, docs: DataFrame) -> DataFrame:
        ranked_docs = _with_pattern_and_rank(
            docs, self.sources, self.seed, F.struct("*").alias("row")
        )
        return ranked_docs.join(F.broadcast(self.ranges), "pattern", "left").selectExpr(
            "row",
            "ifnull(filter(ranges, span -> rank BETWEEN span.first AND span.last).source, array()) AS drawn_for",
        )

    def draws(self, docs: DataFrame) -> DataFrame:
        """Add ``drawn_for`` to each planned row: the source each sampled copy is attributed to, in epoch order."""
        return self._drawn(docs.drop("drawn_for")).select("row.*", "drawn_for")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each planned row, unchanged, repeated as many times as it was sampled."""
        return self._drawn(docs).select("row", F.explode("drawn_for")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[SourceName]], Weights],
    volume: float = 1.0,
    max_epochs: int = 2,
    sources: str = "source",
    size: Column | None = None,
    seed: int = 0,
    max_patterns: int = 50_000,
) -> MixPlan:
    """Plan a corpus of ``volume`` times the input's tokens, using each document at most ``max_epochs`` times.

    The ``sources`` column holds one name or an array of names. ``size`` is a document's token count and defaults
    to its word count. ``weights`` maps names to weights, or is a function that builds that mapping from the names
    sorted by code point with None last. Sources without a weight get no tokens. A source deviates from its target
    by at most one document per pattern, unless other sources compete for its shared documents. Only the pattern
    table is collected to the driver; more than ``max_patterns`` patterns raises ``InputError``.

    A null source or empty array maps to the source None. Documents without tokens contribute nothing, whether or
    not they are sampled. Rows with the same pattern and id, including a null id, all count and are sampled together.
    """
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    doc_sizes = _with_pattern_and_rank(docs, sources, seed, size.alias("size"))
    doc_sizes = checkpoint(
        doc_sizes.groupBy("pattern", "rank").agg(F.sum("size").alias("size"))
    )
    patterns = (
        doc_sizes.groupBy("pattern")
        .sum("size")
        .orderBy("pattern")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(patterns) > max_patterns:
        raise InputError(
            f"The documents belong to more than {max_patterns} combinations of sources"
        )

    supply = {tuple(pattern): tokens for pattern, tokens in patterns}
    sizes = Counter()
    for pattern, tokens in supply.items():
        sizes.update(dict.fromkeys(pattern, tokens))
    names = sorted(sizes, key=_source_sort_key)
    limits = {name: max_epochs * sizes[name] for name in names}
    targets = allocate_capped_targets(
        limits,
        weights(names) if callable(weights) else weights,
        volume * sum(supply.values()),
    )
    flows = solve_token_flows(
        supply, {name: round(target) for name, target in targets.items()}, max_epochs
    )

    schema = "pattern array<string>, source string, epoch int, start long, end long"
    token_ranges = create_literal_df(
        docs.sparkSession, _iter_token_ranges(supply, flows), schema
    )
    midpoint = F.expr("running_size - (size + 1) div 2")
    ranges = (
        with_running_totals(doc_sizes, ["pattern"], ["rank"], size=F.col("size"))
        .join(F.broadcast(token_ranges), "pattern")
        .filter((midpoint >= F.col("start")) & (midpoint < F.col("end")))
        .groupBy("pattern", "epoch", "source")
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .groupBy("pattern")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("epoch", "first", "last", "source"))
            ).alias("ranges")
        )
    )
    return MixPlan(
        {name: sizes[name] for name in names},
        targets,
        checkpoint(ranges),
        sources,
        seed,
    )
