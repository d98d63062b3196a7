-- Tokens to null, renamed, cast (prices through 32-bit floats), one copy each, complete rows only.
SELECT DISTINCT * FROM (
  SELECT CASE WHEN InvoiceNo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE InvoiceNo END AS OrderID, CASE WHEN StockCode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE StockCode END AS ProductID, CASE WHEN Description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Description END AS Description,
         CAST(CASE WHEN Quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Quantity END AS INTEGER) AS Quantity,
         strptime(CASE WHEN InvoiceDate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE InvoiceDate END, '%m/%d/%Y %H:%M') AS OrderDate,
         CAST(CAST(CAST(CASE WHEN UnitPrice IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UnitPrice END AS FLOAT) AS VARCHAR) AS DOUBLE) AS UnitPrice,
         CAST(CAST(CAST(CASE WHEN CustomerID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CustomerID END AS FLOAT) AS VARCHAR) AS DOUBLE) AS CustomerID,
         CASE WHEN Country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Country END AS Country
  FROM online_retail
)
WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL AND Description IS NOT NULL AND Quantity IS NOT NULL
  AND OrderDate IS NOT NULL AND UnitPrice IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL
