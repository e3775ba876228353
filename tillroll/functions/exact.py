"""Decimal arithmetic on numbers of any magnitude. The functions take and return SQL expression strings.

An *exact number* is a struct of ``value``, the nearest double, and ``rest``, the residual between the number and that
double's decimal representation, in units of its 33rd digit. The residual is 0 for nearly every cell. Exact numbers
sort, compare and group like the decimals they represent.

Arithmetic uses unscaled integers with a base-10 exponent derived from the operands, so it behaves the same from 1e-300
to 1e300. It is exact as long as the operands' digits together span no more than 29 places.
"""

from __future__ import annotations

from tillroll.functions.numbers import NUMBER_PATTERN
from tillroll.functions.text import WHITE_SPACE

_MAX_DIGITS = 33
# A plain decimal of up to this many characters round-trips through a double.
_DOUBLE_DIGITS = 15
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_exact_numbers(cells: str) -> str:
    """Parse an array of cells as exact numbers, following ``to_number``. Non-numeric cells become null."""
    is_short = (
        f"_cell >= '+' AND _cell <= ':' AND octet_length(_cell) <= {_DOUBLE_DIGITS}"
    )
    fast_path = f"transform(_cells, _cell -> if({is_short}, try_cast(concat(_cell, 'e0') AS double) + 0D, NULL))"
    is_number = f"_spelled RLIKE r'{NUMBER_PATTERN}' AND abs(try_cast(_spelled AS double)) < double('inf')"
    escaped_whitespace = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)
    slow_path = let(
        "_spelled",
        f"upper(btrim(_cell, '{escaped_whitespace}'))",
        f"if({is_number}, {_parse_exact_number('_spelled')}, NULL)",
    )
    number = f"CASE WHEN _short IS NOT NULL THEN {_number_struct('_short')} WHEN _cell IS NOT NULL THEN {slow_path} END"
    return let(
        "_cells", cells, f"zip_with(_cells, {fast_path}, (_cell, _short) -> {number})"
    )


def from_double(value: str) -> str:
    return f"if({value} IS NULL, NULL, {_number_struct(value)})"


def interpolate(start: str, end: str, fraction: str) -> str:
    """Compute ``start + fraction * (end - start)``, for a fraction with up to three decimal places.

    Nearly all endpoints are small with at most six decimal places, so scaled doubles add them exactly and much faster.
    """
    start_micros, end_micros = (
        f"rint(_ends[{index}].value * 1e6D)" for index in (0, 1)
    )
    result_nanos = f"(1000 * {start_micros} + rint(1000 * double({fraction})) * ({end_micros} - {start_micros}))"
    fits_double = f"""_ends = array({_number_struct(f"{start_micros} / 1e6D")}, {_number_struct(f"{end_micros} / 1e6D")})
                   AND greatest(1000 * abs({start_micros}), 1000 * abs({end_micros}), abs({result_nanos})) < 1e{_DOUBLE_DIGITS}D"""
    exponent = f"{_unit('greatest(abs(_ends[0].value), abs(_ends[1].value))')} + 2"
    unscaled_result = (
        f"_wholes[0] + cast({fraction} AS decimal(6,3)) * (_wholes[1] - _wholes[0])"
    )
    unscaled_endpoints = (
        f"transform(_ends, _end -> {to_unscaled_decimal('_end', '_step')})"
    )
    interpolated = let(
        "_step",
        exponent,
        let(
            "_wholes",
            unscaled_endpoints,
            _parse_exact_number(to_scientific_notation(unscaled_result, "_step")),
        ),
    )
    interpolated = f"if({fits_double}, {_number_struct(f'{result_nanos} / 1e9D + 0D')}, {interpolated})"
    return let(
        "_ends",
        f"array({start}, {end})",
        f"if(_ends[0] <> _ends[1], {interpolated}, _ends[0])",
    )


def round_to_cents(number: str) -> str:
    """Round half-even to two decimal places. Most values have no more than two and skip the decimal conversion."""
    value = f"{number}.value"
    fast_path = _number_struct(
        f"if(rint({value} * 100) / 100 = {value}, {value}, bround({value}, 2))"
    )
    slow_path = let(
        "_fine",
        exponent_for_sum(value, "1"),
        quotient_to_cents(to_unscaled_decimal(number, "_fine"), "_fine", "1"),
    )
    fits_double = f"{number}.rest = 0 AND abs({value}) < 1e12D"
    return f"CASE WHEN {fits_double} THEN {fast_path} WHEN {number} IS NOT NULL THEN {slow_path} END"


def exponent_for_sum(magnitude: str, count: str) -> str:
    """Return the smallest exponent at which ``count`` numbers of up to ``magnitude`` can be summed without overflow."""
    return f"({_unit(f'greatest(abs({magnitude}), 1D)')} + length(string({count})) - 4)"


def to_unscaled_decimal(number: str, exponent: str) -> str:
    """Return ``number / 10 ** exponent`` as a decimal with scale 0."""
    value = f"{number}.value"
    source_exponent = _unit(f"{number}.value")
    unscaled = (
        f"{_shift_decimal_point(f'string({value})', source_exponent)} + {number}.rest"
    )
    return f"cast(if({value} = 0, '0', {to_scientific_notation(unscaled, f'{source_exponent} - {exponent}')}) AS {_INTEGER_DECIMAL_TYPE})"


def to_scientific_notation(significand: str, exponent: str) -> str:
    """Format ``significand * 10 ** exponent`` in scientific notation."""
    return f"concat(string({significand}), 'E', string({exponent}))"


def quotient_to_cents(total: str, exponent: str, count: str) -> str:
    """Divide a total scaled by ``exponent_for_sum`` by a count, rounding half-even to two decimal places."""
    result_exponent = f"greatest({exponent} + 6, -2)"
    rounded = _parse_exact_number(
        to_scientific_notation(
            "_steps + int(2 * pmod(_total, _divisor) + pmod(_steps, 2) > _divisor)",
            result_exponent,
        )
    )
    quotient = let(
        "_steps",
        f"cast((_total - pmod(_total, _divisor)) / _divisor AS {_INTEGER_DECIMAL_TYPE})",
        rounded,
    )
    return let(
        "_total",
        total,
        let(
            "_divisor",
            f"cast({to_scientific_notation(count, f'{result_exponent} - {exponent}')} AS {_INTEGER_DECIMAL_TYPE})",
            quotient,
        ),
    )


def _number_struct(value: str, residual: str = "0L") -> str:
    return f"named_struct('value', {value}, 'rest', {residual})"


def _unit(value: str) -> str:
    return f"(int(floor(log10(least(greatest(abs({value}), 1e-300D), 1e308D)))) - {_MAX_DIGITS - 1})"


def _shift_decimal_point(text: str, target_exponent: str) -> str:
    exponent = f"if(contains({text}, 'E'), int(substring_index({text}, 'E', -1)), 0)"
    return f"""cast({to_scientific_notation(f"substring_index({text}, 'E', 1)", f"{exponent} - {target_exponent}")} AS {_INTEGER_DECIMAL_TYPE})"""


def _parse_exact_number(text: str) -> str:
    difference = f"bigint({_shift_decimal_point('_text', _unit('_value'))} - {_shift_decimal_point('string(_value)', _unit('_value'))})"
    residual = f"if(_value = 0 OR abs(_value) = double('inf'), 0L, {difference})"
    return let(
        "_text",
        text,
        let("_value", "double(_text) + 0D", _number_struct("_value", residual)),
    )
