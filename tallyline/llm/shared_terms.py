"""Find term sets shared between queries, so that each set is summed only once."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np


@dataclass(frozen=True)
class SharingGraph:
    """A DAG of partial sums reused across queries.

    Nodes are numbered with the ``leaves`` first, then the ``shared`` sets, each listing the earlier
    nodes it sums. Each entry in ``queries`` lists nodes that cover each of its leaves exactly once.
    """

    leaves: int
    shared: list[list[int]]
    queries: list[list[int]]

    @property
    def nodes(self) -> int:
        return self.leaves + len(self.shared) + len(self.queries)

    def evaluate(self, accumulators: np.ndarray) -> np.ndarray:
        """Fill ``accumulators`` (one row per node, leaf rows prefilled) in place and return the query rows."""
        for node, operands in enumerate(chain(self.shared, self.queries), self.leaves):
            accumulators[operands].sum(axis=0, out=accumulators[node])
        return accumulators[self.leaves + len(self.shared) :]


def mine_shared_sets(queries: Sequence[Sequence[int]], num_leaves: int) -> SharingGraph:
    """Factor closed frequent itemsets out of the queries until no two share more than one operand.

    The most frequent operand is paired with the one it co-occurs with most. The intersection of the
    queries containing both becomes a new node, which replaces those operands and can itself be shared.
    """
    operands = [set(query) for query in queries]
    queries_by_node = defaultdict(set)
    shared = []
    for query_id, query in enumerate(operands):
        for leaf in query:
            queries_by_node[leaf].add(query_id)
    heap = [(-len(query_ids), node) for node, query_ids in queries_by_node.items()]
    heapq.heapify(heap)
    while heap:
        neg_support, seed = heapq.heappop(heap)
        if len(queries_by_node[seed]) < 2:
            continue
        if len(queries_by_node[seed]) < -neg_support:
            heapq.heappush(heap, (-len(queries_by_node[seed]), seed))
            continue
        cooccurrences = Counter(
            chain.from_iterable(
                operands[query_id] for query_id in queries_by_node[seed]
            )
        )
        cooccurrences[seed] = 0
        ((paired_node, pair_support),) = cooccurrences.most_common(1)
        if pair_support < 2:
            continue
        node, matching_queries = (
            num_leaves + len(shared),
            queries_by_node[seed] & queries_by_node[paired_node],
        )
        common_operands = set.intersection(
            *(operands[query_id] for query_id in matching_queries)
        )
        shared.append(sorted(common_operands))
        queries_by_node[node] = matching_queries
        for operand in common_operands:
            queries_by_node[operand] -= matching_queries
        for query_id in matching_queries:
            operands[query_id] -= common_operands
            operands[query_id].add(node)
        for candidate in (seed, node):
            heapq.heappush(heap, (-len(queries_by_node[candidate]), candidate))
    return SharingGraph(num_leaves, shared, [sorted(query) for query in operands])
