"""Cross-table reports for game designers and administrators."""
