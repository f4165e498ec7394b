-- Sale timestamp at midnight and its calendar date.
SELECT UniqueID,
       CAST(CAST(SaleDate AS DATE) AS TIMESTAMP) AS SaleDate,
       CAST(SaleDate AS DATE) AS SaleDateConverted
FROM housing
