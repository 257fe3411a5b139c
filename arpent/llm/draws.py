"""SQL expressions for random sampling. Values are derived from a hashed key, so task retries are deterministic."""

from arpent.llm.columns import bind, struct_sql

_SWAP_ROUNDS = 64
# Beyond ten standard deviations plus a margin, the hypergeometric tail mass is below double-precision epsilon.
_SUPPORT_RADIUS = "30 + ceil(5 * sqrt(good))"


def uniform(key: str) -> str:
    """Sample uniformly from [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({key}), 11) / pow(2, 53))"


def permute_index(position: str, size: str, key: str) -> str:
    """Map `position` through a random permutation of 0 to `size` - 1 without computing the full permutation.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up all positions by
    reflection, and one random bit per pair decides whether to swap them.
    """
    swap_expr = bind(
        "if(xxhash64(permutation, turn, greatest(here, there)) < 0, there, here)",
        there=f"pmod(shiftrightunsigned(xxhash64(permutation, turn), 1) - here, {size})",
    )
    shuffle_expr = f"aggregate(sequence(1, {_SWAP_ROUNDS}), bigint({position}), (here, turn) -> {swap_expr})"
    return bind(shuffle_expr, permutation=f"xxhash64({key})")


def multivariate_hypergeometric(
    counts: str, population: str, draws: str, key: str
) -> str:
    """Sample the per-category counts of `draws` items drawn without replacement, one category at a time.

    `counts` holds the category sizes and `population` the total size. `draws` must be about half of `population`.
    """
    next_state = struct_sql(
        taken="array_append(urn.taken, drawn)",
        balls="urn.balls - good",
        draws="urn.draws - drawn",
    )
    merge_expr = bind(next_state, drawn=_hypergeometric(f"{key}, size(urn.taken)"))
    initial_state = struct_sql(
        taken="array()::array<bigint>",
        balls=f"bigint({population})",
        draws=f"bigint({draws})",
    )
    return f"aggregate({counts}, {initial_state}, (urn, good) -> {merge_expr}).taken"


def _hypergeometric(key: str) -> str:
    """Sample how many of the `good` items are drawn from `urn`. Both must be bound in the enclosing SQL.

    Uses single-pass weighted reservoir sampling over the support. Each value's weight is derived from the previous
    one, and the value replaces the current choice with probability weight / cumulative weight.
    """
    pmf_ratio = "double(good - k) * (urn.draws - k) / (k + 1) / (urn.balls - good - urn.draws + k + 1)"
    merge_expr = struct_sql(
        weight=f"seen.weight * {pmf_ratio}",
        mass="seen.mass + seen.weight",
        choice=f"if({uniform('draw, k')} * (seen.mass + seen.weight) < seen.weight, k, seen.choice)",
    )
    initial_state = struct_sql(weight="1d", mass="0d", choice="fewest")
    return bind(
        f"aggregate(sequence(fewest, least(good, urn.draws, mean + {_SUPPORT_RADIUS})), {initial_state}, (seen, k) -> {merge_expr}).choice",
        draw=f"xxhash64({key})",
        mean="bigint(double(good) * urn.draws / greatest(urn.balls, 1))",
        fewest=f"greatest(0, good + urn.draws - urn.balls, mean - ({_SUPPORT_RADIUS}))",
    )
