"""Data quality: rows rejected by silver validation, rejection reasons, and reconciliation between layers."""
