"""Work-order analytics on Spark: form workbooks to validated Silver and
Gold tables, a star schema, indicators, reconciliations and lineage audits."""
