"""Calling an external lookup service from executors with bounded concurrency.

Each distinct key is looked up once: keys are de-duplicated with a shuffle,
dealt to a few tasks, and resolved through ``mapInPandas`` with a small pool of
threads in each. The tasks share one budget of calls, however large the cluster is,
and a call that does not answer within ``timeout_s`` counts as no answer. The
answers are joined back to the rows by key.
"""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

Resolver = Callable[..., "str | None"]


def resolve_keys(keys: DataFrame, key_cols: Sequence[str], resolver_factory: Callable[[], Resolver],
                 *, out: str = "response", max_in_flight: int = 10,
                 timeout_s: float = 1.0, tasks: int = 5) -> DataFrame:
    """``keys`` (already distinct) with the service's answer in column ``out``.

    At most ``max_in_flight`` calls wait for an answer at a time, over all tasks:
    the keys go to ``tasks`` tasks that may each make an equal part of them.

    ``resolver_factory()`` is called once per task and returns a function of
    the key values giving the answer text or None. Each task issues its part of
    the calls in waves; calls still running when their wave's ``timeout_s``
    expires are abandoned and give None. The next wave gets new threads then, so
    hanging calls hold up no others; the resolver's client should have a timeout
    of its own, which ends them.
    """
    key_cols = list(key_cols)
    tasks = min(tasks, max_in_flight)
    at_once = max_in_flight // tasks
    schema = ", ".join(f"`{c}` string" for c in key_cols) + f", `{out}` string"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolve = resolver_factory()
        pool = cf.ThreadPoolExecutor(max_workers=at_once)
        try:
            for pdf in batches:
                answers: list[str | None] = [None] * len(pdf)
                args = list(pdf[key_cols].itertuples(index=False, name=None))
                for lo in range(0, len(args), at_once):
                    wave = {pool.submit(resolve, *args[i]): i
                            for i in range(lo, min(lo + at_once, len(args)))}
                    done, hanging = cf.wait(wave, timeout=timeout_s)
                    if hanging:
                        pool.shutdown(wait=False, cancel_futures=True)
                        pool = cf.ThreadPoolExecutor(max_workers=at_once)
                    for fut in done:
                        if fut.exception() is None:
                            answers[wave[fut]] = fut.result()
                yield pdf[key_cols].assign(**{out: answers})
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return keys.select(*[keys[c].cast("string").alias(c) for c in key_cols]) \
        .repartition(tasks).mapInPandas(call, schema)
