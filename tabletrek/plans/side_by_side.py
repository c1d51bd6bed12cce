"""A move whose dumps, uploads and imports run side by side, from the ledger alone.

Each stage has one worker, which takes its next table from status, fewest rows
first, whichever run prepared it. A stage wakes the one after it whenever it has
finished a table, so the first imports run while later tables are still dumped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from queue import SimpleQueue

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.operators import status_views as sv
from tabletrek.plans import moves
from tabletrek.plans.ledger_store import LedgerStore


@dataclass
class Worker:
    """One stage of a move: how it is recorded, which tables are ready for it and what it does."""

    stage: moves.Stage
    ready: Callable[[DataFrame], DataFrame]
    work: Callable[[str], str]
    #: True when a table may have become ready, False when no more will.
    news: SimpleQueue = field(default_factory=SimpleQueue)
    finished: set[str] = field(default_factory=set)


def finish_move(store: LedgerStore, schema: str, sources: Mapping[str, DataFrame], dump_root: str,
                staging_root: str, target) -> DataFrame:
    """Finish the move of ``sources`` that an earlier run left half done, or do all of it.

    Steps that status calls finished aren't repeated, and those that were under
    way are done again from their beginning. A table that fails is flagged and the
    others go on. Returns a row per table: table_name, rows (that the target
    holds), dumped_now, uploaded_now and imported_now (whether this run did the
    step), imported and error.
    """
    spark = store.spark
    moves.clear_interrupted(store, schema)
    store.seed_names(schema, list(sources))
    ours = lambda: store.status().filter((F.col("schema_name") == schema) & F.col("table_name").isin(*sources))
    pending = [r["table_name"] for r in sv.pending_dumps(ours().filter("error = 'N'")).collect()]
    if pending:
        moves.count_tables(store, schema, {t: sources[t] for t in pending}, seed=False)

    def dump_of(table: str) -> moves.Dump:
        return moves.dumps_of(moves.dump_manifests(spark, dump_root, schema, table))[0]

    def upload(table: str) -> str:
        return f"{moves.stage_dump(spark, dump_of(table), staging_root)} lines"

    def load(table: str) -> str:
        dump = dump_of(table)
        return f"{moves.load_table(spark, [replace(dump, path=moves.staged_path(dump, staging_root))], target, dump.rows)} rows"

    workers = [Worker(moves.DUMP, sv.pending_dumps, lambda t: moves.dump_table(sources[t], schema, t, dump_root)),
               Worker(moves.UPLOAD, sv.ready_uploads, upload), Worker(moves.IMPORT, sv.ready_imports, load)]

    def run(worker: Worker, following: Worker | None) -> None:
        tell = following.news.put if following else lambda _: None
        try:
            store.step([(schema, "", worker.stage.category, "START", None)])
            while worker.news.get():
                while row := worker.ready(ours().filter("error = 'N'")).orderBy("rows", "id").first():
                    table = row["table_name"]
                    if moves.run_step(store, worker.stage, schema, table, lambda: worker.work(table)):
                        worker.finished.add(table)
                        tell(True)
            store.step([(schema, "", worker.stage.category, "END", f"{len(worker.finished)} tables")])
        finally:
            tell(False)

    for worker in workers:
        worker.news.put(True)
    workers[0].news.put(False)
    with ThreadPoolExecutor(len(workers)) as pool:
        for done in [pool.submit(run, *pair) for pair in zip(workers, [*workers[1:], None])]:
            done.result()

    final = ours().select("table_name", "imported", "error")
    loaded = [r["table_name"] for r in final.filter("imported = 'Y'").collect()]
    now = [F.col("table_name").isin(*worker.finished).alias(name) for worker, name in zip(workers, ("dumped_now", "uploaded_now", "imported_now"))]
    return final.join(moves.held_rows(spark, target, schema, loaded), "table_name", "left").select(
        "table_name", F.coalesce("loaded_rows", F.lit(0)).alias("rows"), *now, "imported", "error")

