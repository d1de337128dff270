-- uses: _latest_updates
SELECT orderid, updateid, changedat, orderstatus, paymentstatus, shippingcity, expecteddeliverydate,
       actualdeliverydate, update_count
FROM _latest_updates
