"""Column-level building blocks: JSON access, decision rules, text, periods."""
