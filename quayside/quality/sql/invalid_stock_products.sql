SELECT productid, productname, stockquantity FROM direct_products WHERE ifnull(stockquantity, 0) < 1
