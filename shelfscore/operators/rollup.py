"""Rolls monthly facts up to the scorecard key for every period, owner and level at once.

A plain GROUPING SETS query copies each fact row 81 times, and again for each distinct count. Instead:

* rows are pre-aggregated per cell and month, and only those totals are expanded across periods
  and series (see `series` for these terms);
* distinct counts expand each ID across series but not across periods, which are encoded as a
  bitmap. Large series are sharded by ID, so no task ever holds all of a series' IDs;
* any number of metric tables share the final aggregation, so a wide table needs no join on the
  seven-column key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.columns import SCORECARD_KEY, MARKET_COL, OWNER_LEVEL_KEY
from shelfscore.functions.dates import Calendar
from shelfscore.functions.numbers import money
from shelfscore.functions.text import quoted
from shelfscore.operators.measures import CentsExpr, Measures, MetricTable
from shelfscore.operators.relational import aggregate, pack_struct, union_all
from shelfscore.operators.series import Scope, IndependentSeries, DeduplicatedSeries
from shelfscore.session import run_concurrently
from shelfscore.sources.compact import (
    get_metric_parquet_options,
    write_with_compact_decimals,
)
from shelfscore.sources.scratch import stage

# Sketches hold 2**14 hashes: exact up to that count, with a standard error of 0.8% beyond.
SKETCH_BITS = 14

# Periods per bitmap word. Longer calendars are split into several words, each on separate rows.
_BITS_PER_WORD = 63

SeriesStrategy = IndependentSeries | DeduplicatedSeries


@dataclass(frozen=True)
class RollUp:
    """Aggregated `values` of `tables` per period and series group, before expansion to each series."""

    scope: Scope
    series: SeriesStrategy
    tables: Sequence[MetricTable]
    values: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per key present in any table, with each table's columns and flag."""
        return _finalise_keys(self.scope, self.series.name(self.values), self.tables)

    def by_period(self, *table_names: str) -> DataFrame:
        """Return the keys present in any of the named tables, with their columns packed in a struct.

        Within each partition, rows are clustered by market and sorted by `time_period`. Where
        possible, groups are sorted before they are expanded to their many keys. The sort key is a
        single integer, which avoids a comparison sort.
        """
        tables = [table for table in self.tables if table.name in table_names]
        keys = (*SCORECARD_KEY, *self.scope.split_by)
        labels = _string_array_expr(
            sorted(label for _, label in self.scope.calendar.periods)
        )

        def pack_and_sort(
            df: DataFrame, columns: Sequence[str], market_expr: str
        ) -> DataFrame:
            filtered_df = df.filter(" OR ".join(table.flag for table in tables))
            packed_df = filtered_df.selectExpr(
                *columns, pack_struct(c for table in tables for c in table.columns)
            )
            sort_key = f"shiftleft(bigint(hash({market_expr})), 32) + array_position({labels}, time_period)"
            return packed_df.sortWithinPartitions(F.expr(sort_key))

        if any(table.covers for table in tables):
            return pack_and_sort(self.rows(), keys, MARKET_COL)
        group_cols = (*self.series.names, "time_granularity", "time_period")
        groups_df = pack_and_sort(self.values, group_cols, self.series.market)
        return _with_series_labels(self.scope, self.series.name(groups_df)).select(
            *keys, groups_df.columns[-1]
        )


def roll_up(scope: Scope, table: MetricTable) -> DataFrame:
    """Return the table's columns for each key in `scope` that has data."""
    return roll_up_together(scope, [table]).drop(table.flag)


def roll_up_together(
    scope: Scope,
    tables: Sequence[MetricTable],
    read_once: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Return one row per key present in any of `tables`, with each table's columns and flag.

    A table's columns are null for keys that it lacks. Measure names must be unique across tables.
    A roll-up of many tables is materialised in the shared folder, so it is cheap to read repeatedly.
    Set `read_once` to skip that write. With `compact`, the staged copy stores money in a narrower,
    faster type where it fits, and the caller must widen it as the last step.
    """
    return roll_up_groups(scope, tables, read_once, compact).rows()


def roll_up_groups(
    scope: Scope,
    tables: Sequence[MetricTable],
    read_once: bool = False,
    compact: bool = False,
) -> RollUp:
    """Run `roll_up_together` without its final step, so several tables can share the result."""
    facts = []
    for table in tables:
        maxima_with_flags = {
            **table.measures.maxima,
            table.flag: "true",
            "is_key": "true",
        }
        facts += [replace(table.measures, maxima=maxima_with_flags), *table.extras]
    is_wide = len(tables) > 2
    is_expensive = is_wide or any(fact.has_many_ids for fact in facts)
    is_simple = len(scope.levels) == 1 and not is_expensive

    def compute_monthly_totals(fact: Measures) -> DataFrame:
        # Stage large roll-ups: as a single query they are slow to plan and generate poor code.
        totals_df = _aggregate_by_month(scope, fact)
        return (
            stage(totals_df, "months")
            if is_expensive or (fact.per_sku and not is_simple)
            else totals_df
        )

    spark = facts[0].rows.sparkSession
    monthly_dfs = run_concurrently(
        spark, *(partial(compute_monthly_totals, fact) for fact in facts)
    )
    months = union_all(
        map(_pack_measures, monthly_dfs, facts, count()) if is_wide else monthly_dfs
    )
    if is_simple:
        series = IndependentSeries(scope)
    else:
        num_columns = len(SCORECARD_KEY) + sum(len(table.columns) for table in tables)
        series = DeduplicatedSeries(scope, months, "fact_rows", num_columns, "id_kinds")
    totals_df = _aggregate_period_totals(scope, series, months, facts)
    values = totals_df.filter("is_key").selectExpr(
        *series.names,
        "time_granularity",
        "time_period",
        *(
            f"{_output_column_expr(t, expr)} AS {c}"
            for t in tables
            for c, expr in t.columns.items()
        ),
        *(f"{t.flag} IS NOT NULL AS {t.flag}" for t in tables),
    )
    if is_wide and not read_once:
        values = (
            write_with_compact_decimals(values, _stage_values)
            if compact
            else _stage_values(values)
        )
    return RollUp(scope, series, tables, values)


def summarise_months(scope: Scope, fact: Measures) -> DataFrame:
    """Aggregate the fact's mergeable measures per owner, level and month, keeping raw sketches.

    All months in the fact are included, regardless of the scope's calendar. Each market and month
    also gets a total row across all owners, with a null owner and level.
    """
    cells_df = stage(
        aggregate(fact.rows, [*scope.cell, "month_start"], *_partial_agg_exprs(fact)),
        "months",
    )
    series = DeduplicatedSeries(scope, cells_df, "fact_rows", ids="id_kinds")
    merge_exprs = _merges(fact)
    with_periods_df = cells_df.selectExpr("*", "array(month_start) AS periods")
    merged_df = series.total(
        with_periods_df, _alias_exprs(merge_exprs), ["month_start"]
    )
    totals_df = series.name(merged_df).withColumnRenamed("period", "month_start")
    owners_df = _with_series_labels(scope, totals_df).selectExpr(
        MARKET_COL, *OWNER_LEVEL_KEY, "month_start", *merge_exprs
    )
    return union_all(
        [
            owners_df,
            aggregate(
                cells_df, [MARKET_COL, "month_start"], *_alias_exprs(merge_exprs)
            ),
        ]
    )


def _stage_values(values: DataFrame) -> DataFrame:
    return stage(values, "values", **get_metric_parquet_options(values))


def _pack_measures(months: DataFrame, fact: Measures, number: int) -> DataFrame:
    """Pack the fact's measures into a struct, so the union pads other facts with a single null."""
    measure_cols = [name for name in _merges(fact) if name != "is_key"]
    return (
        months.selectExpr("*", pack_struct(measure_cols, number)).drop(*measure_cols)
        if measure_cols
        else months
    )


def _aggregate_period_totals(
    scope: Scope, series: SeriesStrategy, months: DataFrame, facts: list[Measures]
) -> DataFrame:
    """Aggregate every measure of `facts` per series group and period."""
    merge_exprs = {name: expr for fact in facts for name, expr in _merges(fact).items()}
    with_periods_df = months.selectExpr(
        "*", f"{_period_indices_expr(scope.calendar)} AS periods"
    )
    distinct_facts = [fact for fact in facts if fact.distinct]
    counts_df = (
        _aggregate_distinct_measures(scope, series, distinct_facts)
        if distinct_facts
        else None
    )
    result_exprs = {
        name: expr for fact in facts for name, expr in _results(fact).items()
    }
    granularities, labels = zip(*scope.calendar.periods)
    id_cols = (
        ["month_start", "sku"]
        if any(fact.per_sku for fact in facts)
        else ["month_start"]
    )
    return series.total(
        with_periods_df, _alias_exprs(merge_exprs), id_cols, counts_df
    ).selectExpr(
        *series.names,
        f"{_string_array_expr(granularities)}[period] AS time_granularity",
        f"{_string_array_expr(labels)}[period] AS time_period",
        *_alias_exprs(
            {
                name: result_exprs.get(name, name)
                for name in (*merge_exprs, *_get_distinct_measure_names(distinct_facts))
            }
        ),
    )


def _output_column_expr(table: MetricTable, expr: str) -> str:
    """Return SQL for an output column: null for keys `table` lacks, with cents converted to money."""
    masked_expr = f"if({table.flag}, {expr}, NULL)"
    return (
        money(f"{masked_expr} * 0.01") if isinstance(expr, CentsExpr) else masked_expr
    )


def _with_series_labels(scope: Scope, values: DataFrame) -> DataFrame:
    owners, levels = zip(*scope.pairs)
    return values.selectExpr(
        "* EXCEPT (entity_key)",
        f"{_string_array_expr(owners)}[pair] AS division_type",
        f"{_string_array_expr(levels)}[pair] AS supplier_level",
        "coalesce(entity_key, brand_sup) AS entity_key",
    )


def _finalise_keys(
    scope: Scope, values: DataFrame, tables: Sequence[MetricTable]
) -> DataFrame:
    """Map series to scorecard key columns and keep only the keys that the tables cover."""
    labelled_df = _with_series_labels(scope, values)
    column_exprs = {column: column for table in tables for column in table.columns}
    flag_exprs = {table.flag: table.flag for table in tables}
    restricted_tables = [table for table in tables if table.covers]
    for table in restricted_tables:
        column_exprs |= {
            c: f"if({table.covers}, {column_exprs[c]}, NULL)" for c in table.columns
        }
        flag_exprs[table.flag] += f" AND {table.covers}"
    if restricted_tables:
        labelled_df = labelled_df.filter(" OR ".join(flag_exprs.values()))
    return labelled_df.selectExpr(
        *SCORECARD_KEY, *scope.split_by, *_alias_exprs(column_exprs | flag_exprs)
    )


def _aggregate_by_month(scope: Scope, fact: Measures) -> DataFrame:
    """Return the fact's mergeable measures per cell and month, keeping SKU grain if it has one."""
    filtered_df = fact.rows.filter(scope.calendar.days.holds("month_start"))
    keys = [*scope.cell, "month_start"]
    whole_years_expr = f"{fact.whole_years} AS whole_years"
    if not fact.per_sku:
        return aggregate(filtered_df, keys, whole_years_expr, *_partial_agg_exprs(fact))
    cents_exprs = {name: _to_cents(expr) for name, expr in fact.money.items()}
    count_exprs = {"fact_rows": "1L", "id_kinds": str(len(fact.distinct))}
    measure_exprs = _alias_exprs(
        {**count_exprs, **fact.sums, **cents_exprs, **fact.maxima}
    )
    return filtered_df.selectExpr(*keys, "sku", whole_years_expr, *measure_exprs)


def _partial_agg_exprs(fact: Measures) -> tuple[str, ...]:
    """Return SQL for the row count, ID type count and partial aggregate of each mergeable measure."""
    return (
        "count(*) AS fact_rows",
        f"{len(fact.distinct) + len(fact.estimates)} AS id_kinds",
        *(f"sum({expr}) AS {name}" for name, expr in fact.sums.items()),
        *(f"sum({_to_cents(expr)}) AS {name}" for name, expr in fact.money.items()),
        *(f"max({expr}) AS {name}" for name, expr in fact.maxima.items()),
        *(
            f"theta_sketch_agg({id_expr}, {SKETCH_BITS}) AS {name}"
            for name, id_expr in fact.estimates.items()
        ),
    )


def _merges(fact: Measures) -> dict[str, str]:
    """Return the SQL that merges partial aggregates, keyed by measure name."""
    return {
        **{name: f"sum({name})" for name in (*fact.sums, *fact.money)},
        **{name: f"max({name})" for name in fact.maxima},
        **{name: f"theta_union_agg({name}, {SKETCH_BITS})" for name in fact.estimates},
    }


def _results(fact: Measures) -> dict[str, str]:
    """Return the SQL that finalises approximate and exact distinct counts after aggregation."""
    return {
        **{name: f"theta_sketch_estimate({name})" for name in fact.estimates},
        **{
            name: f"coalesce({name}, 0)"
            for distinct in fact.distinct
            for name in distinct.counts
        },
    }


def _get_distinct_measure_names(facts: Sequence[Measures]) -> list[str]:
    return [
        name for fact in facts for distinct in fact.distinct for name in distinct.names
    ]


def _aggregate_distinct_measures(
    scope: Scope, series: SeriesStrategy, facts: Sequence[Measures]
) -> DataFrame:
    """Aggregate distinct measures per series group and bitmap word, as arrays aligned with `periods`."""
    measure_names = _get_distinct_measure_names(facts)
    bit_positions = range(min(len(scope.calendar.periods), _BITS_PER_WORD))
    bit_totals_expr = _array_expr(
        f"sum(if(periods & {1 << bit}L = 0, NULL, weight))" for bit in bit_positions
    )
    by_measure_df = aggregate(
        union_all(
            _build_id_period_bitmaps(scope, series, fact, measure_names)
            for fact in facts
        ),
        [*series.group, "word", "measure"],
        f"{bit_totals_expr} AS totals",
        "bit_or(periods) AS periods",
    )
    by_group_df = aggregate(
        series.deal(by_measure_df),
        [*series.group, "word"],
        *(
            f"max(totals) FILTER (WHERE measure = {i}) AS {name}"
            for i, name in enumerate(measure_names)
        ),
        "bit_or(periods) AS periods",
    )
    set_bits_expr = f"filter(sequence(0, {bit_positions[-1]}), bit -> getbit(periods, bit) = 1) AS bits"
    return by_group_df.selectExpr("*", set_bits_expr).selectExpr(
        *series.group,
        f"transform(bits, bit -> word * {_BITS_PER_WORD} + bit) AS periods",
        *(f"transform(bits, bit -> {name}[bit]) AS {name}" for name in measure_names),
    )


def _build_id_period_bitmaps(
    scope: Scope, series: SeriesStrategy, fact: Measures, measure_names: list[str]
) -> DataFrame:
    """Return one row per group, ID and measure, with a `periods` bitmap and a per-period `weight`.

    All ID types share a single scan of the fact. Each intermediate row represents one ID and has a
    slot for each measure of that ID type. `measure` is the measure's index in `measure_names`.
    """
    slots = range(max(len(distinct.names) for distinct in fact.distinct))
    id_type_rows = []
    for distinct in fact.distinct:
        slot_exprs = [
            f"if({condition}, bits, 0L), 1L" for condition in distinct.counts.values()
        ]
        slot_exprs += [
            f"bits, {_to_cents(amount)}" for amount in distinct.money.values()
        ]
        slot_exprs += ["0L, 0L"] * (len(slots) - len(slot_exprs))
        measure_offset = measure_names.index(distinct.names[0])
        id_type_rows.append(
            f"{measure_offset}, cast({distinct.id} AS string), {', '.join(slot_exprs)}"
        )
    merge_exprs = {}
    for slot in slots:
        merge_exprs[f"periods_{slot}"] = f"bit_or(periods_{slot})"
        merge_exprs[f"weight_{slot}"] = f"max(weight_{slot})"

    filtered_df = fact.rows.filter(scope.calendar.days.holds("month_start"))
    keyed_df = series.gather(filtered_df, [distinct.id for distinct in fact.distinct])
    ids_df = (
        keyed_df.selectExpr(
            "*", f"inline({_period_bitmap_expr(scope.calendar, fact.whole_years)})"
        )
        .selectExpr(
            *series.lot, "word", _stack_expr(id_type_rows, ["kind", "id", *merge_exprs])
        )
        .filter("id IS NOT NULL")
    )
    dedup_keys = ["kind", "id", "word"]
    ids_df = series.thin(ids_df, dedup_keys, _alias_exprs(merge_exprs))
    is_weighted = any(distinct.money for distinct in fact.distinct)
    measure_rows = [
        f"kind + {i}, periods_{i}, {f'weight_{i}' if is_weighted else '1L'}"
        for i in slots
    ]
    return (
        aggregate(
            series.spread(ids_df),
            [*series.shard, *dedup_keys],
            *_alias_exprs(merge_exprs),
        )
        .selectExpr(
            *series.group,
            "word",
            _stack_expr(measure_rows, ["measure", "periods", "weight"]),
        )
        .filter("periods <> 0")
    )


def _get_period_indices_by_month(
    calendar: Calendar, whole_years: bool
) -> list[list[int]]:
    """Return, for each calendar month, the indices of its periods in `calendar.periods`."""
    index_by_period = {period: i for i, period in enumerate(calendar.periods)}
    return [
        [index_by_period[p] for p in calendar.periods_of(m, whole_years)]
        for m in calendar.months
    ]


def _period_indices_expr(calendar: Calendar) -> str:
    """Return SQL for the indices of the periods that a monthly total contributes to."""
    whole_year_expr, capped_year_expr = (
        _month_lookup_expr(
            calendar,
            [
                _array_expr(map(str, indices))
                for indices in _get_period_indices_by_month(calendar, whole_years)
            ],
        )
        for whole_years in (True, False)
    )
    return f"if(whole_years, {whole_year_expr}, {capped_year_expr})"


def _period_bitmap_expr(calendar: Calendar, whole_years: bool) -> str:
    """Return SQL for a fact row's period bitmap, as an array of (`word`, `bits`) structs."""
    month_exprs = []
    for period_indices in _get_period_indices_by_month(calendar, whole_years):
        bits_by_word = {}
        for word, bit in (divmod(index, _BITS_PER_WORD) for index in period_indices):
            bits_by_word[word] = bits_by_word.get(word, 0) | 1 << bit
        month_exprs.append(
            _array_expr(
                f"struct({w} AS word, {b}L AS bits)" for w, b in bits_by_word.items()
            )
        )
    return _month_lookup_expr(calendar, month_exprs)


def _month_lookup_expr(calendar: Calendar, month_exprs: Sequence[str]) -> str:
    month_offset = calendar.first_month.year * 12 + calendar.first_month.month
    return f"get({_array_expr(month_exprs)}, year(month_start) * 12 + month(month_start) - {month_offset})"


def _stack_expr(rows: Sequence[str], columns: Sequence[str]) -> str:
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({', '.join(columns)})"


def _array_expr(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def _string_array_expr(strings: Iterable[str]) -> str:
    return _array_expr(map(quoted, strings))


def _alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    return [
        name if expr == name else f"{expr} AS {name}"
        for name, expr in expressions.items()
    ]


def _to_cents(amount: str) -> str:
    return f"cast(({amount}) * 100 AS bigint)"
