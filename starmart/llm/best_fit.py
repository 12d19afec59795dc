"""Best-fit bin packing with per-source limits and duplicate-cluster conflicts."""

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass


@dataclass(slots=True)
class Bin:
    """Cluster and source bitmaps of a bin. ``sources[n]`` marks sources with over *n* items."""

    sources: list[int]
    clusters: int = 0

    def refuses(self, source_mask: int, cluster_mask: int) -> bool:
        return bool(self.sources[-1] & source_mask or self.clusters & cluster_mask)

    def take(self, source_mask: int, cluster_mask: int) -> None:
        self.clusters |= cluster_mask
        for level, bitmap in enumerate(self.sources):
            self.sources[level], source_mask = (
                bitmap | source_mask,
                bitmap & source_mask,
            )


def pack_best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin ID and offset for each ``(size, source, cluster)`` item, in input order.

    Open bins are kept sorted by free space. The search starts at the first bin that fits the item
    and skips bins that already contain its cluster or ``max_per_source`` items from its source.
    This selects the tightest compatible bin, with ties going to the oldest. A new bin is opened
    only if no compatible bin exists. A source or cluster of None never conflicts.
    """
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_masks, cluster_masks = {None: 0}, {None: 0}
    for size, source_name, cluster_name in items:
        if not 0 < size <= capacity:
            raise ValueError(f"An item of size {size} does not suit bins of {capacity}")
        source_mask = source_masks.setdefault(source_name, 1 << len(source_masks))
        cluster_mask = cluster_masks.setdefault(cluster_name, 1 << len(cluster_masks))
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            if not bins[open_bins[i][1]].refuses(source_mask, cluster_mask):
                free_space, bin_id = open_bins.pop(i)
                break
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append(Bin([0] * max_per_source))
        bins[bin_id].take(source_mask, cluster_mask)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        yield bin_id, capacity - free_space
