-- Distinct whole category texts.
SELECT DISTINCT categories AS categories_list FROM business
