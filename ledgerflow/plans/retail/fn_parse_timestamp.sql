SELECT InvoiceNo, InvoiceDate, strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS OrderDate FROM online_retail
