SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon FROM $labelled_loans
