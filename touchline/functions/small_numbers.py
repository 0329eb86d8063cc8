"""SQL expressions that bit-pack several numbers into one ``bigint`` for sorting and shuffling.

An entry of small integers is packed into a single code. Any other entry gets the sentinel ``UNPACKABLE_CODE`` and
is stored in a fallback array alongside the codes, so no value is rounded or truncated.
"""

from collections.abc import Iterable, Sequence

BITS_PER_VALUE = 7
MAX_VALUES = 63 // BITS_PER_VALUE
UNPACKABLE_CODE = -1

_OFFSET = 2 ** (BITS_PER_VALUE - 1)


def double_array_sql(values: Iterable[str]) -> str:
    """Build SQL for an array of the values cast to double."""
    return f"array({', '.join(f'double({value})' for value in values)})"


def pack_entry_sql(values: Sequence[str]) -> tuple[str, str]:
    """Build SQL for an entry's packed code and its :func:`double_array_sql` fallback (null if the values fit)."""
    if len(values) > MAX_VALUES:
        raise ValueError(f"A code holds {MAX_VALUES} values, not {len(values)}")
    doubles = [f"double({value})" for value in values]
    can_pack = " AND ".join(
        f"abs({value}) < {_OFFSET} AND {value} = rint({value})" for value in doubles
    )
    bit_fields = (
        f"shiftleft(bigint({value}) + {_OFFSET}, {shift})"
        for value, shift in zip(doubles, _bit_shifts(len(values)))
    )
    return (
        f"IF({can_pack}, {' | '.join(bit_fields)}, {UNPACKABLE_CODE})",
        f"IF({can_pack}, NULL, {double_array_sql(values)})",
    )


def unpack_entries_sql(codes: str, fallbacks: str, width: int) -> str:
    """Build SQL that restores entries of ``width`` values from arrays of packed codes and fallback entries."""
    unpacked = double_array_sql(
        f"(shiftright(code, {shift}) & {2**BITS_PER_VALUE - 1}) - {_OFFSET}"
        for shift in _bit_shifts(width)
    )
    fallback_index = (
        f"size(filter(slice({codes}, 1, place), other -> other = {UNPACKABLE_CODE}))"
    )
    return f"transform({codes}, (code, place) -> IF(code = {UNPACKABLE_CODE}, {fallbacks}[{fallback_index}], {unpacked}))"


def _bit_shifts(width: int) -> range:
    return range(BITS_PER_VALUE * (width - 1), -1, -BITS_PER_VALUE)
