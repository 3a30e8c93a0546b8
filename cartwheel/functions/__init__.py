"""Reusable column expressions.  All are built-in Spark expressions, so they
run inside whole-stage code generation with no Python in the hot path."""

from cartwheel.functions.text import (
    blank_to_null, lower_email, normalize_gender, normalize_status, null_text,
    strip_bom_and_cr, trim_ws,
)
