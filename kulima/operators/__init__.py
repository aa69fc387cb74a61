"""Reusable DataFrame operators.

    columns     column sets of wide exports: selection, headers, renames,
                empty columns, casts, answer codes, 'other' answers, recodes,
                choice labels, inline repeat groups, crosstabs
    relational  first row per key, safe joins, key filters, stacking
    ranking     positions and exact quantiles within groups by ordered buckets
    ordering    numbering, fill-down, previous-row comparison, group totals,
                duplicate flags within ordered groups
    repair      row repairs: answer order, gated answers, parts over a total,
                bands
"""
