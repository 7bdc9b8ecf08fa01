-- The fact table after one load.
SELECT * FROM facts
