SELECT InvoiceNo AS OrderID, StockCode AS ProductID, Description, Quantity, InvoiceDate AS OrderDate, UnitPrice, CustomerID, Country FROM online_retail
