"""PageRank on the directed payment graph: from scratch, for a fixed number of iterations, or incrementally."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row

from mulewatch.functions.frames import (
    aggregate,
    with_sql_columns,
    cache_partitioned_by,
    union_all,
)
from mulewatch.functions.numeric import double, safe_divide, total
from mulewatch.operators.link_blocks import LinkBlocks, Superstep, State, link_blocks
from mulewatch.operators.skew import Salting, salted_join
from mulewatch.sources.scratch import materialize, materialized

log = logging.getLogger(__name__)

# Iterations between convergence checks. Six lets the extrapolation cancel cycles of length one, two and three.
SWEEP_ITERATIONS = 6

# Enough rounds for a closed cycle to absorb the mass of 100 billion accounts.
MAX_PUSH_ROUNDS = 240

# An update is local if it affects at most this fraction of the links and converges within this many sweeps.
MAX_LOCAL_FRACTION = 0.1
MAX_LOCAL_SWEEPS = 12

PairSource = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when the ranks do not converge within the iteration limit."""


def _build_weighted_links(
    pairs: DataFrame, accounts: DataFrame, damping: float, *sender_columns: str
) -> DataFrame:
    """Build links weighted by the fraction of the sender's rank they carry, with any extra ``sender_columns``.

    Every account also gets a zero-weight self-loop, so accounts without incoming links stay in each aggregation.
    """
    edges = pairs.selectExpr("from_acct AS src", "to_acct AS dst").dropna()
    links = salted_join(
        edges,
        accounts.selectExpr("acct AS src", "out_degree", *sender_columns),
        "src",
        "dst",
    )
    self_loops = accounts.selectExpr(
        "acct AS src", "acct AS dst", f"{double(0)} AS weight", *sender_columns
    )
    return links.selectExpr(
        "src", "dst", f"{double(damping)} / out_degree AS weight", *sender_columns
    ).unionByName(self_loops)


def _partition_links(
    links: DataFrame, salting: Salting
) -> AbstractContextManager[DataFrame]:
    """Cache the links, co-partitioned with each iteration's sums."""
    return cache_partitioned_by(
        salting.spread(links, "dst"), salting.join_keys, links.count()
    )


def _join_sender_links(
    links: DataFrame, salting: Salting, senders: DataFrame
) -> DataFrame:
    """Join the values of the given senders to their outgoing links."""
    return links.join(
        salting.replicate(senders).hint("shuffle_hash"), salting.join_keys
    )


def _run_power_iterations(
    blocks: LinkBlocks, masses: DataFrame, iterations: int
) -> DataFrame:
    """Chain iterations into one plan. ``previous`` and ``earlier`` hold the masses one and two iterations back."""

    def build_superstep(history_size: int) -> Superstep:
        return Superstep(
            lambda state: (state[0], state[:history_size]),
            lambda history, inflow: [1 + inflow, *history],
        )

    supersteps = [
        build_superstep(max(2 - remaining, 0))
        for remaining in reversed(range(iterations))
    ]
    return blocks.after(
        supersteps,
        masses.selectExpr("src", "mass", "mass AS previous"),
        ["mass", "previous", "earlier"],
    )


def _extrapolate_masses(
    masses: DataFrame, sweep: int, stats: Row, damping: float
) -> DataFrame:
    """Extrapolate along the two slowest-decaying error terms (Haveliwala et al., 2003), which halves the iterations.

    Rank trapped in closed cycles converges at exactly the damping rate, and the rest at the rate of the total mass.
    """
    if sweep == 0:
        decay = damping**SWEEP_ITERATIONS
        return with_sql_columns(
            masses, mass=f"(mass - {double(decay)}) / {double(1 - decay)}"
        )
    if sweep == 1 and 0 < stats.rate <= damping:
        return with_sql_columns(
            masses,
            mass=f"mass + (mass - earlier) * {double(stats.rate**2 / (1 - stats.rate**2))}",
        )
    return masses


@materialized
def pagerank(
    pairs: DataFrame,
    accounts: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Add ``pagerank``, within a relative tolerance, to a DataFrame of the pairs' accounts and their ``out_degree``.

    Dangling accounts (those with no payees) distribute their rank uniformly, which only rescales the solution. The job
    therefore solves ``mass = 1 + damping * (mass received from payers)`` and normalises once at the end. Convergence is
    checked per account, so the tolerance does not loosen as the graph grows. Encoding the keys with
    ``AccountIdEncoder`` makes the iterations much cheaper.
    """
    masses = accounts.selectExpr("acct AS src", f"{double(1)} AS mass")
    with link_blocks(pairs, accounts, damping) as blocks:
        for sweep, completed in enumerate(range(0, max_iterations, SWEEP_ITERATIONS)):
            iterations = min(SWEEP_ITERATIONS, max_iterations - completed)
            masses = materialize(_run_power_iterations(blocks, masses, iterations))
            stats = aggregate(
                masses,
                [],
                mass="sum(mass)",
                rate=safe_divide("sum(mass - previous)", "sum(previous - earlier)"),
                change="coalesce(max(abs(mass - earlier) / greatest(mass, 1)), 0)",
            ).first()
            log.debug(
                "PageRank iteration %d: largest relative change %.2g",
                completed + iterations,
                stats.change,
            )
            # The remaining error is a geometric tail of this change at the slowest rate; normalising can double it.
            decay = damping ** min(iterations, 2)
            if 2 * stats.change * decay / (1 - decay) < tolerance:
                ranked = accounts.join(masses.withColumnRenamed("src", "acct"), "acct")
                return ranked.selectExpr(
                    *accounts.columns, f"mass / {double(stats.mass)} AS pagerank"
                )
            masses = _extrapolate_masses(masses, sweep, stats, damping)
    raise ConvergenceError(
        f"PageRank did not reach a relative error of {tolerance} in {max_iterations} iterations"
    )


@materialized
def pagerank_after(
    pairs: DataFrame, accounts: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add ``pagerank`` after exactly ``iterations`` power iterations from uniform ranks, regardless of convergence."""
    links = materialize(_build_weighted_links(pairs, accounts, damping))
    salting = Salting(links, "src")
    account_count = max(accounts.count(), 1)
    ranks = accounts.selectExpr(
        "acct AS src", f"{double(1 / account_count)} AS pagerank"
    )
    with _partition_links(links, salting) as cached_links:
        for _ in range(iterations):
            inflows = materialize(
                aggregate(
                    _join_sender_links(cached_links, salting, ranks),
                    ["dst"],
                    inflow="sum(weight * pagerank)",
                )
            )
            # Rank lost to damping or dangling accounts is redistributed uniformly.
            teleport_rank = (
                1 - inflows.selectExpr("coalesce(sum(inflow), 0)").first()[0]
            ) / account_count
            ranks = inflows.selectExpr(
                "dst AS src", f"inflow + {double(teleport_rank)} AS pagerank"
            )
    return accounts.join(ranks.withColumnRenamed("src", "acct"), "acct")


def _residual_thresholds(tolerance: float) -> tuple[float, float]:
    """Return the convergence threshold for residuals, and the lower threshold above which they are pushed."""
    convergence_threshold = tolerance / (2 + tolerance)
    return convergence_threshold, convergence_threshold / 4


def _residual_above(limit: float) -> str:
    return f"abs(residual) > {double(limit)}"


def _push_residuals(
    links: DataFrame, salting: Salting, state: DataFrame, should_push: str, rounds: int
) -> DataFrame:
    """Chain rounds in which each account matching ``should_push`` adds its residual to its mass and propagates it.

    Only the accounts reached so far are processed, and only the links of pushing accounts produce rows.
    """
    active = state.filter(should_push).selectExpr(
        "src", f"{double(0)} AS mass", "residual"
    )
    is_self_loop = "weight = 0"
    for _ in range(rounds):
        active = aggregate(
            _join_sender_links(links, salting, active).filter(
                f"{is_self_loop} OR {should_push}"
            ),
            ["dst"],
            mass=f"sum(IF({is_self_loop}, mass + IF({should_push}, residual, 0), 0))",
            residual=f"sum(IF({should_push}, weight, 1) * residual)",
        ).withColumnRenamed("dst", "src")
    base_state = state.selectExpr(
        "src", "mass", f"IF({should_push}, 0, residual) AS residual"
    )
    return aggregate(
        base_state.unionByName(active),
        ["src"],
        mass="sum(mass)",
        residual="sum(residual)",
    )


def _push_residuals_globally(
    blocks: LinkBlocks, state: DataFrame, push_threshold: float, rounds: int
) -> DataFrame:
    """Whole-graph version of ``_push_residuals``. Initially small residuals are deferred until after the last round."""

    def send(is_first: bool, block_state: State) -> tuple[np.ndarray, State]:
        pushed = np.where(np.abs(block_state[1]) > push_threshold, block_state[1], 0)
        unpushed = block_state[1] - pushed
        return pushed, [
            block_state[0] + pushed,
            *(
                (np.zeros_like(unpushed), unpushed)
                if is_first
                else (unpushed, block_state[2])
            ),
        ]

    def receive(retained: State, inflow: np.ndarray) -> State:
        return [retained[0], retained[1] + inflow, retained[2]]

    supersteps = [
        Superstep(partial(send, round_index == 0), receive)
        for round_index in range(rounds)
    ]
    new_state = blocks.after(
        supersteps,
        state.select("src", "mass", "residual"),
        ["mass", "moving", "resting"],
    )
    return new_state.selectExpr("src", "mass", "moving + resting AS residual")


@materialized
def pushed_pagerank(
    pairs: DataFrame,
    accounts: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_rounds: int = MAX_PUSH_ROUNDS,
) -> DataFrame:
    """Like ``pagerank``, but warm-start from each account's previous ``mass`` (0 if it has none) and update it.

    An account's residual is the right-hand side of the PageRank equation minus its mass. After a few new links most
    residuals are still small, so only the large ones are pushed (Andersen, Chung and Lang, 2006). The error in the
    masses solves the same equation with the residuals in place of the constant 1, so a bound on the residuals also
    bounds the relative error of every mass. Each ``residual`` is recomputed from scratch and its final value returned.
    """
    convergence_threshold, push_threshold = _residual_thresholds(tolerance)
    is_unconverged = _residual_above(convergence_threshold)
    masses = accounts.selectExpr("acct AS src", "double(mass) AS mass")
    residual_step = Superstep(
        lambda block_state: (block_state[0], block_state),
        lambda retained, inflow: [retained[0], 1 + inflow - retained[0]],
    )
    with link_blocks(pairs, accounts, damping) as blocks:
        state, rounds = (
            materialize(blocks.after([residual_step], masses, ["mass", "residual"])),
            0,
        )
        while True:
            unconverged_count, total_mass = state.selectExpr(
                f"count_if({is_unconverged})", "sum(mass)"
            ).first()
            log.debug(
                "PageRank after %d rounds of pushes: %d accounts unsettled",
                rounds,
                unconverged_count,
            )
            if not unconverged_count:
                ranked = accounts.drop("mass", "residual").join(
                    state.withColumnRenamed("src", "acct"), "acct"
                )
                return with_sql_columns(ranked, pagerank=f"mass / {double(total_mass)}")
            if rounds >= max_rounds:
                raise ConvergenceError(
                    f"PageRank did not reach a relative error of {tolerance} in {max_rounds} rounds"
                )
            sweep_rounds = min(SWEEP_ITERATIONS, max_rounds - rounds)
            state = materialize(
                _push_residuals_globally(blocks, state, push_threshold, sweep_rounds)
            )
            rounds += sweep_rounds


def _adjust_residuals(
    accounts: DataFrame, new_pairs: DataFrame, pair_source: PairSource, damping: float
) -> DataFrame:
    """Adjust the residuals for ``new_pairs``, whose senders now divide their mass among more payees."""
    damped_mass = f"{double(damping)} * mass"
    senders = accounts.filter("new_payees > 0").selectExpr(
        "acct AS from_acct",
        f"{damped_mass} / out_degree AS current",
        f"coalesce(try_divide({damped_mass}, out_degree - new_payees), 0) AS former",
    )
    senders = materialize(senders)
    # Each link's contribution changes by current - former. New links had no former contribution, so add it back.
    links = with_sql_columns(pair_source(senders), is_refund="false").unionByName(
        with_sql_columns(new_pairs, is_refund="true")
    )
    contributions = salted_join(
        links, senders, "from_acct", "to_acct"
    ).withColumnRenamed("to_acct", "acct")
    deltas = aggregate(
        contributions, ["acct"], change="sum(IF(is_refund, former, current - former))"
    )
    return with_sql_columns(
        accounts.join(deltas, "acct", "left"), residual="residual + coalesce(change, 0)"
    ).drop("change")


class _AffectedSubgraph:
    """The accounts affected by an update. Only ``is_open`` accounts have their links loaded and can push residuals."""

    def __init__(
        self,
        accounts: DataFrame,
        pair_source: PairSource,
        damping: float,
        tolerance: float,
    ) -> None:
        self._pairs_from = pair_source
        self._damping = damping
        self._pairs = []
        self._is_unsettled, self._is_large = map(
            _residual_above, _residual_thresholds(tolerance)
        )
        self._everyone = accounts.selectExpr(
            "acct", "out_degree", "mass", "residual", "false AS is_open"
        )
        self.accounts = self._everyone.filter(self._is_unsettled)

    def outlook(self) -> Row:
        """Count unconverged accounts (``unsettled``), those not yet open (``closed``) and ``links`` after expansion."""
        return aggregate(
            self.accounts,
            [],
            unsettled=f"count_if({self._is_unsettled})",
            closed=f"count_if({self._is_unsettled} AND NOT is_open)",
            links=total("out_degree", f"is_open OR {self._is_unsettled}"),
        ).first()

    def widen(self) -> None:
        """Expand the subgraph by loading the links of unconverged accounts and adding their payees."""
        frontier = self.accounts.filter(
            f"{self._is_unsettled} AND NOT is_open"
        ).selectExpr("acct AS from_acct")
        self._pairs.append(
            materialize(
                salted_join(
                    self._pairs_from(frontier), frontier, "from_acct", "to_acct"
                )
            )
        )
        new_payees = (
            self._pairs[-1]
            .selectExpr("to_acct AS acct")
            .distinct()
            .join(self.accounts, "acct", "left_anti")
        )
        updated = with_sql_columns(
            self.accounts, is_open=f"is_open OR {self._is_unsettled}"
        )
        self.accounts = materialize(
            updated.unionByName(self._everyone.join(new_payees, "acct", "left_semi"))
        )

    def push(self, rounds: int, link_count: int) -> None:
        links = materialize(
            _build_weighted_links(
                union_all(self._pairs), self.accounts, self._damping, "is_open"
            )
        )
        state = self.accounts.withColumnRenamed("acct", "src")
        salting = Salting(links, "src", link_count)
        new_state = _push_residuals(
            links, salting, state, f"(is_open AND {self._is_large})", rounds
        )
        attributes = self.accounts.drop("mass", "residual")
        self.accounts = materialize(
            attributes.join(new_state.withColumnRenamed("src", "acct"), "acct")
        )


def local_push_pagerank(
    new_pairs: DataFrame,
    accounts: DataFrame,
    pair_source: PairSource,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_rounds: int = MAX_PUSH_ROUNDS,
) -> DataFrame | None:
    """Like ``pushed_pagerank`` after a few ``new_pairs``, but read only the links of accounts that need to push.

    The materialized ``accounts`` hold the ``mass`` and ``residual`` from the last update (0 and 1 for a new account),
    and an ``out_degree`` that includes their ``new_payees``. Given a DataFrame of ``from_acct``, ``pair_source`` must
    return at least those senders' pairs, including new ones. Return None if the update propagates so far that reading
    the whole graph is cheaper.
    """
    total_links, changed_links = accounts.selectExpr(
        total("out_degree"), total("out_degree", "new_payees > 0")
    ).first()
    if changed_links > MAX_LOCAL_FRACTION * total_links:
        return None
    accounts = materialize(_adjust_residuals(accounts, new_pairs, pair_source, damping))
    subgraph = _AffectedSubgraph(accounts, pair_source, damping, tolerance)
    rounds = 0
    while (stats := subgraph.outlook()).unsettled:
        rounds += SWEEP_ITERATIONS
        if stats.links > MAX_LOCAL_FRACTION * total_links or rounds > min(
            max_rounds, MAX_LOCAL_SWEEPS * SWEEP_ITERATIONS
        ):
            return None
        if stats.closed:
            subgraph.widen()
        subgraph.push(SWEEP_ITERATIONS, stats.links)
    log.info(
        "PageRank settled by pushing along %d of %d links", stats.links, total_links
    )
    updates = subgraph.accounts.selectExpr("acct", "struct(mass, residual) AS moved")
    merge_exprs = {
        name: f"coalesce(moved.{name}, {name})" for name in ("mass", "residual")
    }
    merged = materialize(
        with_sql_columns(accounts.join(updates, "acct", "left"), **merge_exprs).drop(
            "moved"
        )
    )
    return with_sql_columns(
        merged, pagerank=f"mass / {double(merged.selectExpr('sum(mass)').first()[0])}"
    )
