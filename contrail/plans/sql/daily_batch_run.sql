-- The daily batch returns the reconciliation of its run.
SELECT * FROM ({{reconcile_layers}})
