"""Stream storage scoped to a ledger generation, so a ledger reset also resets all its streams."""

from __future__ import annotations

from stockval.sources.warehouse import Warehouse

_LEDGER_GENERATION_KEY = "ledger_generation"


class StreamTables(Warehouse):
    """The tables and checkpoint of one stream, stored under the current generation of ``ledger``.

    Each stream commits independently, so any number can run concurrently with each other and with
    batch loads. After a ledger reset, the same stream name resolves to a new, empty directory.
    """

    def __init__(self, ledger: Warehouse, stream_name: str) -> None:
        super().__init__(ledger.spark, ledger.stream_folder(stream_name))
        self.ledger = ledger
        self.ledger_generation = ledger.generation


class Generation:
    """The generations of a stream's tables and their ledger, captured when it was created."""

    def __init__(self, tables: Warehouse) -> None:
        self._numbers = [(tables, tables.generation)]
        if isinstance(tables, StreamTables):
            self._numbers.append((tables.ledger, tables.ledger_generation))

    def check(self) -> None:
        """Raise ``RuntimeError`` if any job has since reset the tables or their ledger."""
        for warehouse, expected_generation in self._numbers:
            warehouse.reload()
            if warehouse.generation != expected_generation:
                raise RuntimeError(
                    f"{warehouse.root} was reset; set its streams up again"
                )


def validate_ledger_generation(tables: Warehouse, ledger: Warehouse) -> None:
    """Raise ``ValueError`` if ``tables`` outside the ledger were built from an older generation.

    Stale tables are not cleared here, since their warehouse may also hold unrelated tables.
    """
    recorded_generation = tables.progress(_LEDGER_GENERATION_KEY)
    if recorded_generation is None:
        tables.commit({}, progress={_LEDGER_GENERATION_KEY: ledger.generation})
    elif recorded_generation != ledger.generation:
        raise ValueError(
            f"{ledger.root} was reset; reset {tables.root} too, or use a new one"
        )
