"""Run many iterative fits with shared passes over the data.

A *solver* is a generator that yields the trials it needs evaluated, receives their aggregated sums, and finally
returns its result. This lets each solver be written as a plain loop while any number of them run in lockstep.
"""

from collections.abc import Callable, Generator, Iterable, Sequence
from itertools import islice
from typing import Any, TypeVar

import numpy as np

Result = TypeVar("Result")
Solver = Generator[list[Any], list[np.ndarray], Result]


class SolverError(ArithmeticError):
    """Raised when an iterative method neither finds a solution nor proves that none exists."""


def combine_solvers(solvers: Iterable[Solver[Result]]) -> Solver[list[Result]]:
    """Combine solvers into one that takes only as many passes as the longest-running of them."""
    solvers, results = list(solvers), {}
    responses = dict.fromkeys(solvers)
    while responses:
        requests = {}
        for solver, response in responses.items():
            try:
                requests[solver] = solver.send(response)
            except StopIteration as stop:
                results[solver] = stop.value
        sums = iter(
            (yield [trial for trials in requests.values() for trial in trials])
            if requests
            else ()
        )
        responses = {
            solver: list(islice(sums, len(trials)))
            for solver, trials in requests.items()
        }
    return [results[solver] for solver in solvers]


def race_solvers(*solvers: Solver[Result]) -> Solver[Result]:
    """Run alternative solvers with shared passes and return the result of the first to finish."""
    responses = [None] * len(solvers)
    while True:
        try:
            requests = [
                solver.send(response)
                for solver, response in zip(solvers, responses, strict=True)
            ]
        except StopIteration as stop:
            return stop.value
        sums = iter((yield [trial for trials in requests for trial in trials]))
        responses = [list(islice(sums, len(trials))) for trials in requests]


def run_solver(
    solver: Solver[Result],
    evaluate_trials: Callable[[Sequence], list[np.ndarray]] | None,
) -> Result:
    """Run a solver to completion and return its result."""
    response = None
    while True:
        try:
            trials = solver.send(response)
        except StopIteration as stop:
            return stop.value
        response = evaluate_trials(trials)
