"""Options for reading and pruning result files."""

from __future__ import annotations

from dataclasses import dataclass

from gridloom.functions.times import DEFAULT_START_DATE

MULTISET, ALIGNED = "multiset", "aligned"


@dataclass(frozen=True)
class ReadOptions:
    """Settings for a scan of result files.

    Attributes:
        sep: The field separator.
        start_date: The reference timestamp; ``Time`` values are offsets from it in seconds.
        remove_duplicates: Drop a series that matches an earlier series of the same component.
        remove_zeros: Drop a series that is all 0 or all 1, unless it is its component's only series.
        match: With ``"multiset"``, two series match if they contain the same values in any order.
            With ``"aligned"``, they must be equal row by row, so a distinct signal is never dropped.
        multi_line: Allow line breaks in quoted fields. This costs three shuffles of all lines.
    """

    sep: str = ";"
    start_date: str = DEFAULT_START_DATE
    remove_duplicates: bool = True
    remove_zeros: bool = True
    match: str = MULTISET
    multi_line: bool = False

    def __post_init__(self) -> None:
        if len(self.sep) != 1 or self.sep in '"\r\n':
            raise ValueError(f"{self.sep!r} cannot separate fields")
        if self.match not in (MULTISET, ALIGNED):
            raise ValueError(
                f"match must be {MULTISET!r} or {ALIGNED!r}, not {self.match!r}"
            )


DEFAULT_OPTIONS = ReadOptions()
