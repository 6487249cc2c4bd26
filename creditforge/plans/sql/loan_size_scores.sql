SELECT response, (-amount::BIGINT)::DOUBLE AS score
FROM $labelled_loans
WHERE response IS NOT NULL AND amount IS NOT NULL
